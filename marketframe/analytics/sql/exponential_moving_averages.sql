SELECT symbol, trade_date, close,
       list_reduce(so_far, lambda mean, next: 2 / 13 * next + 11 / 13 * mean) AS ema_12,
       list_reduce(so_far, lambda mean, next: 2 / 27 * next + 25 / 27 * mean) AS ema_26
FROM (
    SELECT *, list(close::DOUBLE) OVER (PARTITION BY symbol ORDER BY trade_date) AS so_far
    FROM facts WHERE close IS NOT NULL
)
