SELECT DISTINCT ON (symbol) symbol, trade_date, bar_id, quoted.close AS close, quoted.volume AS volume,
       received_at
FROM feed WHERE complete
ORDER BY trade_date DESC, bar_id DESC
