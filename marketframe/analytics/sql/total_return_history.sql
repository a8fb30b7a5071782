WITH splits AS (
    SELECT symbol, trade_date AS day, arg_max(split_ratio, bar_id) AS ratio
    FROM feed WHERE isfinite(split_ratio) AND split_ratio > 0 GROUP BY ALL
),
dividends AS (
    SELECT symbol, day,
           cash / (SELECT coalesce(product(ratio), 1) FROM splits WHERE symbol = d.symbol AND day > d.day)
               AS amount
    FROM (
        SELECT symbol, trade_date AS day, arg_max(dividend, bar_id) AS cash
        FROM feed WHERE isfinite(dividend) AND dividend > 0 GROUP BY ALL
    ) d
),
closes AS (
    SELECT *, close / (SELECT coalesce(product(ratio), 1) FROM splits WHERE symbol = f.symbol AND day > known)
                  AS restated
    FROM (
        SELECT symbol, trade_date, close,
               greatest(trade_date, make_timestamp(epoch_us(ingested_at))::DATE) AS known
        FROM facts WHERE close > 0
    ) f
)
SELECT c.symbol, c.trade_date, 100 * (c.close / p.close - 1) AS price_return_pct,
       100 * ((c.restated + coalesce(sum(amount) FILTER (day <= c.known), 0)
                          - coalesce(sum(amount) FILTER (day <= p.known), 0)) / p.restated - 1)
           AS total_return_pct
FROM closes c
ASOF JOIN closes p ON p.symbol = c.symbol AND c.trade_date > p.trade_date
LEFT JOIN dividends d ON d.symbol = c.symbol
GROUP BY c.symbol, c.trade_date, c.close, p.close, c.restated, p.restated
