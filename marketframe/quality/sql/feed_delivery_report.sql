WITH bars AS (
    SELECT *, trade_date < max(trade_date) OVER (PARTITION BY symbol ORDER BY bar_id) AS backdated,
           count(DISTINCT whole_close) OVER (PARTITION BY symbol, trade_date) AS closes
    FROM (
        SELECT bar_id, symbol, trade_date, complete, if(complete, quoted.close, NULL) AS whole_close,
               (epoch_us(received_at) - epoch_us(bar_time)) / 1e6 AS delay, count(*) AS copies
        FROM feed GROUP BY ALL
    )
)
SELECT symbol, count(*) AS deliveries, sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (NOT complete) AS incomplete_bars,
       count(DISTINCT trade_date) FILTER (complete) AS dates_covered,
       count(DISTINCT trade_date) FILTER (closes > 1) AS dates_revised,
       count(*) FILTER (backdated) AS backdated_bars, median(delay) AS median_delay_seconds
FROM bars GROUP BY symbol
