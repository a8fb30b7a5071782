SELECT CASE grouping(exchange, sector, month_start)
           WHEN 0 THEN 'month' WHEN 1 THEN 'sector' WHEN 3 THEN 'exchange' ELSE 'all' END AS group_level,
       exchange, sector, month_start, count(DISTINCT symbol) AS symbols, count(*) AS row_count,
       sum(volume)::BIGINT AS total_volume, sum(close::DECIMAL(38, 4) * volume) AS turnover
FROM (SELECT *, date_trunc('month', trade_date)::DATE AS month_start FROM facts)
WHERE close > 0 AND volume > 0
GROUP BY ROLLUP (exchange, sector, month_start)
HAVING count(*) > 0
