SELECT *, 100 * product(1 + mean_return_pct / 100) OVER (PARTITION BY sector ORDER BY trade_date)
              AS index_level
FROM (
    SELECT sector, trade_date, count(*) AS symbols, avg(daily_return_pct) AS mean_return_pct
    FROM daily_returns GROUP BY ALL
)
