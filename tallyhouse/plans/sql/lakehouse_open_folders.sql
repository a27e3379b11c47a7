-- The rows of each delivered file in the fixed folders of its batch.
-- needs: checked_rows
WITH placed AS (
    SELECT batch_date, source_file, unnest(['bronze', 'silver']) AS layer,
           'BatchDate=' || batch_date || unnest(['', if(is_valid_record, '/accepted', '/rejected')]) AS folder
    FROM checked_rows WHERE origin = 'delivered'
)
SELECT layer, folder, batch_date, source_file, count(*) AS row_count FROM placed GROUP BY ALL
