SELECT symbol, company_name, sector, count(*) AS row_count, max(trade_date) AS latest_date,
       sum(volume)::BIGINT AS total_volume
FROM raw_prices JOIN dim_stock USING (symbol)
WHERE trade_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
  AND sector IN ('Banking', 'Food & Drink', 'x'' OR ''1''=''1')
GROUP BY ALL
