SELECT symbol, trade_date, ln(volume) AS actual_log_volume,
       avg(ln(volume)) OVER w AS baseline_log_volume
FROM facts WHERE volume > 0
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 20 AND trade_date >= DATE '2025-04-01'
