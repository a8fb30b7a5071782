WITH splits AS (
    SELECT symbol, trade_date AS split_date, arg_max(split_ratio, bar_id) AS ratio
    FROM feed WHERE isfinite(split_ratio) AND split_ratio > 0 GROUP BY ALL
)
SELECT r.symbol, trade_date, coalesce(product(ratio), 1) AS split_factor,
       open / split_factor AS adj_open, high / split_factor AS adj_high,
       low / split_factor AS adj_low, close / split_factor AS adj_close
FROM raw_prices r
LEFT JOIN splits s ON s.symbol = r.symbol AND split_date > trade_date
    AND split_date > make_timestamp(epoch_us(ingested_at))::DATE
GROUP BY r.symbol, trade_date, open, high, low, close
