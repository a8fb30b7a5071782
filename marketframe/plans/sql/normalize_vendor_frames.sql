WITH elements AS (
    SELECT response_id, symbol, [h.field FOR h IN header] AS fields,
           unnest(frame, max_depth := 2), generate_subscripts(frame, 1)::INT AS bar_no
    FROM vendor_responses WHERE error_text IS NULL
),
bars AS (
    SELECT response_id, bar_no, symbol,
           TRY_CAST(regexp_extract(stamp, '^\d{4}-\d\d-\d\d') AS DATE) AS trade_date,
           cells[list_position(fields, 'Open')] AS open, cells[list_position(fields, 'High')] AS high,
           cells[list_position(fields, 'Low')] AS low, cells[list_position(fields, 'Close')] AS close,
           TRY_CAST(trunc(cells[list_position(fields, 'Volume')]) AS BIGINT) AS volume
    FROM elements
)
SELECT * FROM bars
WHERE NOT (isnan(open) OR isnan(high) OR isnan(low) OR isnan(close))
QUALIFY bool_and(trade_date IS NOT NULL AND volume IS NOT NULL) OVER (PARTITION BY response_id)
