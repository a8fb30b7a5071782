SELECT date_trunc('week', received_at)::DATE AS week, symbol, count(*),
       (sum(count(*)) OVER (PARTITION BY week))::BIGINT
FROM feed GROUP BY week, symbol
