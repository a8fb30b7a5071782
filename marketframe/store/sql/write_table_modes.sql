WITH sizes AS (
    SELECT count(*) AS total, count(*) FILTER (delivered_at < TIMESTAMPTZ '2025-06-01 00:00:00+00') AS early,
           total - early AS later
    FROM price_batches
),
writes AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS write_no,
           unnest(['append', 'append', 'replace', 'fail', 'replace']) AS write_mode,
           unnest([early, total, 0, total, later]) AS given,
           unnest([early, early + total, early + total, early + total,
                   if(later > 0, later, early + total)]) AS rows_after
    FROM sizes
)
SELECT write_no, write_mode,
       CASE WHEN given = 0 THEN 'skipped' WHEN write_mode = 'fail' THEN 'refused' ELSE 'written' END
           AS outcome,
       if(outcome = 'written', given, 0) AS rows_written, rows_after
FROM writes
