SELECT symbol, trade_date, max(high) OVER whole AS year_high, min(low) OVER whole AS year_low,
       coalesce(high > max(high) OVER earlier, false) AS new_high,
       coalesce(low < min(low) OVER earlier, false) AS new_low
FROM facts
WINDOW whole AS (PARTITION BY symbol ORDER BY trade_date RANGE INTERVAL 364 DAYS PRECEDING),
       earlier AS (PARTITION BY symbol ORDER BY trade_date
                   RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
