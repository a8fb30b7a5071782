SELECT symbol, 'no_prices' AS problem, company_name, 0::BIGINT AS stored_rows, NULL::DATE AS latest_date
FROM dim_stock ANTI JOIN raw_prices USING (symbol)
UNION ALL
SELECT symbol, 'not_tracked', NULL, count(*), max(trade_date)
FROM raw_prices ANTI JOIN dim_stock USING (symbol)
GROUP BY symbol
