SELECT symbol, trade_date, if(close > ma_7, 'up', 'down') AS direction, close, ma_7
FROM facts WHERE close <> ma_7
QUALIFY (close > ma_7) <> lag(close > ma_7) OVER (PARTITION BY symbol ORDER BY trade_date)
