SELECT DISTINCT ON (request_id, d.symbol) request_id, d.symbol, trade_date, close,
       (make_timestamp(epoch_us(requested_at))::DATE - trade_date)::INT AS age_days,
       coalesce(age_days > 7, true) AS stale
FROM (SELECT request_id, requested_at, unnest(picked_labels) AS label FROM dashboard_requests)
JOIN dim_stock d ON label = company_name || ' (' || d.symbol || ')'
LEFT JOIN raw_prices r ON r.symbol = d.symbol AND ingested_at <= requested_at
ORDER BY trade_date DESC
