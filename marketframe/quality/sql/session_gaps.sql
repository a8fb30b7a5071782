WITH expected AS (
    SELECT symbol, exchange, trade_date, id,
           count(id) OVER (PARTITION BY symbol ORDER BY trade_date) AS rows_so_far,
           count(id) OVER (PARTITION BY symbol) AS all_rows
    FROM dim_stock
    JOIN (SELECT DISTINCT exchange, trade_date FROM facts) USING (exchange)
    LEFT JOIN raw_prices USING (symbol, trade_date)
)
SELECT symbol, min(trade_date) AS first_missing, max(trade_date) AS last_missing, exchange,
       count(*) AS sessions_missed, rows_so_far = all_rows AS ongoing
FROM expected WHERE id IS NULL AND rows_so_far > 0
GROUP BY symbol, exchange, rows_so_far, all_rows
