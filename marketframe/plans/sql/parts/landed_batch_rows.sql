SELECT DISTINCT ON (symbol, trade_date) symbol, trade_date, open, high, low, close, volume
FROM batches ANTI JOIN raw_prices USING (symbol, trade_date)
WHERE batch_id NOT IN (
    SELECT batch_id FROM batches
    WHERE symbol IS NULL OR trade_date IS NULL OR list_count([open, high, low, close])
        < list_count([quoted.open, quoted.high, quoted.low, quoted.close])
)
ORDER BY row_id
