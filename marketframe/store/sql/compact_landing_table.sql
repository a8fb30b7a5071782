SELECT date_trunc('month', trade_date)::DATE AS month_start, count(*) AS row_count,
       count(DISTINCT symbol) AS symbols, min(id) AS min_id, max(id) AS max_id,
       sum(close) AS close_sum, sum(volume)::BIGINT AS volume_sum
FROM raw_prices GROUP BY ALL
