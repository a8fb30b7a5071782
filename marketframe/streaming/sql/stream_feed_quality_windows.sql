SELECT coalesce(exchange, '(untracked)') AS exchange,
       date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       count(DISTINCT bar_id) AS bars, count(DISTINCT symbol) AS symbols,
       count(DISTINCT bar_id) FILTER (NOT complete) AS incomplete_bars,
       count(DISTINCT bar_id) FILTER (quoted.high < quoted.low) AS inverted_bars
FROM feed LEFT JOIN dim_stock USING (symbol)
GROUP BY 1, 2
