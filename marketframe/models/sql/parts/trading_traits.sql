SELECT symbol, avg(ln(high / low)) AS log_range, avg(ln(volume)) AS log_volume,
       avg(ln(close)) AS log_price
FROM facts WHERE low > 0 AND close > 0 AND volume > 0 AND high >= low
GROUP BY symbol HAVING count(*) >= 60
