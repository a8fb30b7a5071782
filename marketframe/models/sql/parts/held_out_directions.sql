SELECT symbol, trade_date,
       lag(daily_return_pct) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_return_pct,
       daily_return_pct > 0 AS went_up
FROM facts
QUALIFY previous_return_pct + daily_return_pct IS NOT NULL AND trade_date >= DATE '2025-04-01'
