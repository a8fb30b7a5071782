SELECT symbol, trade_date, open, high, low, close, volume, daily_return_pct, ma_7 FROM facts
