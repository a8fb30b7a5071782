SELECT symbol, company_name, sector, exchange, TIMESTAMPTZ '2025-06-26 14:00:00+00' AS updated_at
FROM listed
UNION ALL
SELECT * FROM dim_stock ANTI JOIN listed USING (symbol)
