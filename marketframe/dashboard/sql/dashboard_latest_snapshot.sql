SELECT request_id, symbol, company_name, sector, trade_date, close, daily_return_pct, ma_7, volume
FROM selected
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY request_id, symbol)
