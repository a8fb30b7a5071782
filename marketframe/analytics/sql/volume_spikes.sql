SELECT symbol, trade_date, volume, median(volume) OVER w AS usual_volume,
       volume / usual_volume AS volume_ratio
FROM facts WHERE volume > 0
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 20 AND volume >= 3 * usual_volume
