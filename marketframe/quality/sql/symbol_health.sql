SELECT symbol, count(id) AS row_count, max(trade_date) AS latest_date,
       (DATE '2025-06-26' - latest_date)::INT AS age_days,
       count(id) FILTER (open + high + low + close IS NULL) AS null_price_rows,
       count(id) FILTER (high < low) AS inverted_rows,
       row_count > 0 AND age_days <= 7 AND null_price_rows = 0 AND inverted_rows = 0 AS healthy
FROM dim_stock LEFT JOIN raw_prices USING (symbol)
GROUP BY symbol
