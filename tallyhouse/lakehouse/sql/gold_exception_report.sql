-- Rejections per batch, file and reason.
-- needs: verdicts
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY batch_date, source_file) AS file_rows FROM verdicts)
SELECT batch_date, source_file, reason, count(*) AS rejected_rows,
       count(*) FILTER (reason = rejection_reasons) AS sole_reason_rows, file_rows,
       count(*) / file_rows AS rejected_share
FROM (SELECT *, unnest(string_split(rejection_reasons, '|')) AS reason FROM sized WHERE NOT is_valid_record)
GROUP BY batch_date, source_file, reason, file_rows
