SELECT symbol, row_number() OVER (ORDER BY lower(company_name), symbol) AS seq_no,
       company_name || ' (' || symbol || ')' AS label, company_name, sector, exchange,
       seq_no <= 5 AS is_default
FROM dim_stock
