SELECT count(*), (SELECT count(*) FROM dim_stock) - count(DISTINCT symbol),
       DATE '2025-06-26' - max(trade_date), count(*) - count(open + high + low + close),
       count(*) FILTER (high < low), count(*) - count(DISTINCT (symbol, trade_date))
FROM facts
