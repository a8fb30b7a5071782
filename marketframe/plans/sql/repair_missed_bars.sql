SELECT DISTINCT ON (symbol, trade_date) symbol, trade_date, open, high, low, close, volume, bar_id
FROM usable_feed f ANTI JOIN raw_prices USING (symbol, trade_date)
WHERE trade_date > (SELECT min(trade_date) FROM raw_prices WHERE symbol = f.symbol)
  AND trade_date < (SELECT max(trade_date) FROM raw_prices WHERE symbol = f.symbol)
ORDER BY bar_id
