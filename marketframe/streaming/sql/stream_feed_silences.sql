WITH pauses AS (
    SELECT symbol, received_at AS silent_since,
           lead(received_at) OVER (PARTITION BY symbol ORDER BY received_at) AS resumed_at,
           epoch_us(coalesce(resumed_at, (SELECT max(received_at) FROM feed_bars))) - epoch_us(received_at)
               AS micros
    FROM (SELECT DISTINCT symbol, received_at FROM feed WHERE complete)
)
SELECT symbol, silent_since, resumed_at, micros // 3600000000 AS silent_hours
FROM pauses WHERE micros > 7 * 24 * 3600000000
