SELECT sector, row_number() OVER (ORDER BY sector) AS seq_no, count(*) AS instruments,
       (SELECT min(trade_date) FROM facts) AS d_min, (SELECT max(trade_date) FROM facts) AS d_max
FROM dim_stock GROUP BY sector
