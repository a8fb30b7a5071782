WITH compared AS (
    SELECT symbol, trade_date, vendor_close <> close AS restated, vendor_close / close AS ratio
    FROM raw_prices
    JOIN (
        SELECT symbol, trade_date, arg_max(close, bar_id) AS vendor_close
        FROM feed WHERE close IS NOT NULL GROUP BY ALL
    ) USING (symbol, trade_date)
    WHERE close > 0
)
SELECT symbol, count(*) AS compared_days, count(*) FILTER (restated) AS restated_days,
       min(trade_date) FILTER (restated) AS first_restated,
       max(trade_date) FILTER (restated) AS last_restated,
       median(ratio) FILTER (restated) AS median_ratio
FROM compared GROUP BY symbol
