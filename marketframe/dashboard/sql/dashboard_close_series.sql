SELECT company_name, row_number() OVER (PARTITION BY company_name ORDER BY trade_date, symbol) AS point_no,
       symbol, trade_date, close
FROM facts
