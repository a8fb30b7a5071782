WITH offers AS (
    SELECT symbol, trade_date, open, high, low, close, volume, 'feed' AS served_by, bar_id AS number
    FROM feed
    UNION ALL
    SELECT symbol, trade_date, open, high, low, close, volume, 'fallback', row_id FROM batches
)
SELECT DISTINCT ON (symbol, trade_date) symbol, trade_date, open, high, low, close, volume, served_by
FROM offers JOIN ranges USING (symbol)
WHERE trade_date BETWEEN start_date AND end_date AND open + high + low + close + volume IS NOT NULL
QUALIFY served_by = 'feed' OR NOT bool_or(served_by = 'feed') OVER (PARTITION BY symbol)
ORDER BY number
