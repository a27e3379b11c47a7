-- Every Bronze row with typed fields.
-- needs: parsed_rows
SELECT * EXCLUDE (origin, ingested_at_utc) FROM parsed_rows WHERE origin = 'stored'
