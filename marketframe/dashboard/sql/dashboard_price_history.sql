SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY symbol, trade_date) AS seq_no,
       symbol, company_name, sector, trade_date, open, high, low, close, volume, daily_return_pct, ma_7
FROM selected
