SELECT symbol, trade_date, daily_return_pct,
       if(count(*) OVER w = 20, stddev_samp(ticks) OVER w / 10000 * sqrt(252), NULL) AS volatility_pct
FROM daily_returns
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
