WITH presets AS (
    SELECT symbol, unnest(['1M', '3M', 'YTD']) AS preset, DATE '2025-06-26' AS end_day,
           unnest(['2025-05-26', '2025-03-26', '2024-12-31'])::DATE AS base_day
    FROM dim_stock
),
closes AS (
    SELECT * FROM raw_prices WHERE close > 0
)
SELECT p.symbol, preset, b.trade_date AS base_date, b.close AS base_close, e.trade_date AS end_date,
       e.close AS end_close, 100 * (e.close - b.close) / b.close AS return_pct
FROM presets p
ASOF LEFT JOIN closes b ON p.symbol = b.symbol AND base_day >= b.trade_date
ASOF LEFT JOIN closes e ON p.symbol = e.symbol AND end_day >= e.trade_date
