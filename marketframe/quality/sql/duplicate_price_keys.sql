SELECT symbol, trade_date, count(*) AS row_count, count(DISTINCT row_id) AS deliveries,
       count(DISTINCT (quoted, volume)) AS versions, min(row_id) AS first_row_id
FROM batches GROUP BY symbol, trade_date HAVING count(*) > 1
