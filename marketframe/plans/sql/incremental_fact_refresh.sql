WITH bars AS (
    SELECT * FROM raw_prices WHERE ingested_at < TIMESTAMPTZ '2025-06-16 00:00:00+00'
),
earlier AS (
    SELECT * EXCLUDE (c, p, total, n, place),
           (sign((c - p) * p) * ((abs(c - p) * 2000000 + abs(p)) // nullif(2 * abs(p), 0))
               * 0.0001)::DECIMAL(10, 4) AS daily_return_pct,
           if(place >= 7, sign(total) * ((2 * abs(total) + n) // nullif(2 * n, 0)) * 0.0001, NULL)
               ::DECIMAL(14, 4) AS ma_7
    FROM (
        SELECT *, lag(c) OVER w AS p, sum(c) OVER w AS total, count(c) OVER w AS n,
               row_number() OVER w AS place
        FROM (SELECT *, (close * 10000)::HUGEINT AS c FROM bars)
        WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS 6 PRECEDING)
    )
)
SELECT symbol, trade_date, if(e.id IS NULL, 'insert', 'update') AS change_type,
       f.close, f.daily_return_pct, f.ma_7
FROM facts f LEFT JOIN earlier e USING (symbol, trade_date)
WHERE e.id IS NULL
   OR e.daily_return_pct IS DISTINCT FROM f.daily_return_pct
   OR e.ma_7 IS DISTINCT FROM f.ma_7
