-- Each step of the recursion is one run: per symbol, the next date to ask for and the bars landed.
WITH RECURSIVE runs(symbol, run_date, next_date, bar_ids) AS (
    SELECT symbol, DATE '2025-06-22', latest_date + 1, []::BIGINT[] FROM ranges
    UNION ALL
    SELECT symbol, run_date + 1,
           if(bool_and(sound), max(trade_date) + 1, next_date), if(bool_and(sound), list(bar_id), [])
    FROM (
        SELECT r.symbol, run_date, next_date, trade_date, min(bar_id) AS bar_id,
               bool_and(open + high + low + close + volume IS NOT NULL) AS sound
        FROM runs r
        LEFT JOIN feed f ON f.symbol = r.symbol AND complete
            AND trade_date BETWEEN coalesce(next_date, run_date + 1 - 365) AND run_date + 1
            AND epoch_us(received_at) <= epoch_us(run_date + 1 + TIME '14:00:00')
        WHERE run_date < DATE '2025-06-27'
        GROUP BY ALL
    )
    GROUP BY symbol, run_date, next_date
)
SELECT DISTINCT symbol, trade_date, open, high, low, close, volume,
       (run_date + TIME '14:00:00') AT TIME ZONE 'UTC' AS ingested_at
FROM (SELECT run_date, unnest(bar_ids) AS bar_id FROM runs) JOIN feed USING (bar_id)
