SELECT symbol, sector FROM facts WHERE close > 0 GROUP BY ALL HAVING count(*) > 60
