WITH closes AS (
    SELECT * FROM facts WHERE close IS NOT NULL
),
calendar AS (
    SELECT symbol, unnest(generate_series(min(trade_date), (SELECT max(trade_date) FROM facts),
                                          INTERVAL 1 DAY))::DATE AS calendar_date
    FROM closes GROUP BY symbol
)
SELECT d.symbol, calendar_date, close, trade_date AS price_date, trade_date < calendar_date AS is_filled
FROM calendar d ASOF JOIN closes c ON d.symbol = c.symbol AND calendar_date >= trade_date
WHERE isodow(calendar_date) <= 5
