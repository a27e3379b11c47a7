-- The verdict on every stored Bronze row.
-- needs: checked_rows
SELECT * FROM checked_rows WHERE origin = 'stored'
