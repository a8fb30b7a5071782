WITH calls AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY response_id) AS call_no
    FROM vendor_responses
),
successes AS (
    SELECT DISTINCT ON (symbol) * FROM calls
    WHERE call_no <= 3 AND error_text IS NULL AND len(frame) > 0
    ORDER BY call_no
)
SELECT symbol, if(call_no IS NULL, 'empty', 'answered') AS status,
       coalesce(call_no, 3)::INT AS attempts, [0, 3, 9][attempts] AS backoff_seconds,
       response_id, coalesce(len(frame), 0)::INT AS frame_rows
FROM (SELECT DISTINCT symbol FROM calls) LEFT JOIN successes USING (symbol)
