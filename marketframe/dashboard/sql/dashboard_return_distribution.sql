WITH points AS (
    SELECT request_id, company_name, daily_return_pct, (daily_return_pct * 10000)::BIGINT AS ticks
    FROM selected WHERE daily_return_pct IS NOT NULL
),
boxes AS (
    SELECT request_id, company_name, count(*) AS return_count,
           quantile_cont(ticks, [0.25, 0.5, 0.75]) AS q
    FROM points GROUP BY ALL
)
SELECT request_id, company_name, return_count,
       q[1] / 10000 AS q1, q[2] / 10000 AS median, q[3] / 10000 AS q3,
       min(daily_return_pct) AS whisker_low, max(daily_return_pct) AS whisker_high
FROM boxes JOIN points USING (request_id, company_name)
WHERE ticks BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1])
GROUP BY ALL
