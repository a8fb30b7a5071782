WITH bars AS (
    SELECT symbol, trade_date, open, high, low, close, volume
    FROM raw_prices
    WHERE symbol IN (SELECT symbol FROM dim_stock UNION SELECT symbol FROM listed)
    UNION ALL
    SELECT * FROM landed
)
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
