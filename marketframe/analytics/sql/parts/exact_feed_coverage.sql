SELECT day, count(*), count(DISTINCT symbol), count(DISTINCT (symbol, trade_date)),
       (SELECT count(DISTINCT (symbol, trade_date)) FROM feed
        WHERE received_at::DATE <= day)
FROM (SELECT *, received_at::DATE AS day FROM feed) GROUP BY day
