WITH fences AS (
    SELECT company_name, quantile_cont(ticks, 0.25) AS q1, quantile_cont(ticks, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS floor, q3 + 1.5 * (q3 - q1) AS ceiling
    FROM daily_returns GROUP BY company_name
)
SELECT symbol, trade_date, company_name, daily_return_pct, if(ticks < floor, 'low', 'high') AS side,
       if(ticks < floor, floor, ceiling) / 10000 AS fence
FROM daily_returns JOIN fences USING (company_name)
WHERE ticks NOT BETWEEN floor AND ceiling
