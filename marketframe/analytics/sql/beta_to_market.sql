WITH paired AS (
    SELECT symbol, ticks AS own, (sum(ticks) OVER w - ticks) / nullif(count(*) OVER w - 1, 0) AS market
    FROM daily_returns
    WINDOW w AS (PARTITION BY exchange, trade_date)
)
SELECT symbol, count(*) AS paired_days,
       if(count(DISTINCT market) > 1, regr_slope(own, market), NULL) AS beta,
       if(count(DISTINCT market) > 1, regr_intercept(own, market) / 10000, NULL) AS alpha,
       if(count(DISTINCT market) > 1 AND count(DISTINCT own) > 1, corr(own, market) ^ 2, NULL) AS r_squared
FROM paired WHERE market IS NOT NULL
GROUP BY symbol HAVING count(*) >= 60
