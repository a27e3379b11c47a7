-- Stored Bronze rows and newly delivered ones, with typed fields.
-- needs: bronze_ingest
WITH stripped AS (
    SELECT *, regexp_replace(amount, '^[\s\x0B]+|[\s\x0B]+$', '', 'g') AS number,
           regexp_extract(regexp_replace(created_date, '^[\s\x0B]+|[\s\x0B]+$', '', 'g'),
                          '(?s)^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[ T].*)?)?)?$',
                          ['y', 'm', 'd']) AS parts
    FROM (SELECT 'stored' AS origin, * FROM raw_transactions
          UNION ALL BY NAME
          SELECT 'delivered' AS origin, * FROM bronze_ingest)
)
SELECT origin, trim(transaction_id, ' ') AS transaction_id, account_id,
       try_cast(nullif(parts.y, '0000') || '-' || coalesce(nullif(parts.m, ''), '1') || '-'
                || coalesce(nullif(parts.d, ''), '1') AS DATE) AS created_date,
       CASE WHEN regexp_full_match(number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(try_cast(number AS DECIMAL(38, 2)) AS DECIMAL(18, 2)) END AS amount,
       amount AS raw_amount, currency, trim(transaction_type, ' ') AS transaction_type,
       source_file, ingested_at_utc, batch_date
FROM stripped
