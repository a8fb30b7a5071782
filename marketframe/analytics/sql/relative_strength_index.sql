WITH changes AS (
    SELECT symbol, trade_date,
           (close - lag(close) OVER (PARTITION BY symbol ORDER BY trade_date))::DOUBLE AS change
    FROM facts WHERE close IS NOT NULL
    QUALIFY change IS NOT NULL
),
histories AS (
    SELECT symbol, trade_date, list(greatest(change, 0)) OVER w AS gains,
           list(greatest(-change, 0)) OVER w AS losses
    FROM changes
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
averages AS (
    SELECT symbol, trade_date,
           list_reduce([list_avg(gains[:14])] || gains[15:], lambda a, b: (13 * a + b) / 14) AS gain,
           list_reduce([list_avg(losses[:14])] || losses[15:], lambda a, b: (13 * a + b) / 14) AS loss
    FROM histories WHERE len(gains) >= 14
)
SELECT symbol, trade_date, if(gain + loss = 0, 50, 100 * gain / (gain + loss)) AS rsi_14 FROM averages
