SELECT symbol, trade_date, open, high, low, close, volume, false AS is_new FROM raw_prices
UNION ALL (
    SELECT DISTINCT ON (symbol, trade_date) symbol, trade_date, open, high, low, close, volume, true
    FROM usable_feed ANTI JOIN raw_prices USING (symbol, trade_date)
    ORDER BY bar_id
)
