WITH bars AS (
    SELECT *, bool_or(open + high + low + close + volume IS NULL) OVER (PARTITION BY symbol) AS failed
    FROM feed SEMI JOIN listed USING (symbol)
    WHERE complete AND trade_date BETWEEN DATE '2024-06-26' AND DATE '2025-06-26'
),
stored AS (
    SELECT DISTINCT ON (symbol, trade_date) * FROM bars WHERE NOT failed ORDER BY bar_id
),
totals AS (
    SELECT (SELECT count(*) FROM listed) AS symbols_listed,
           (SELECT count(DISTINCT symbol) FROM bars WHERE failed) AS symbols_failed,
           count(*) AS rows_inserted,
           max(trade_date) AS latest_date,
           (count(*) = 0)::INT
               + (count(DISTINCT symbol) < (SELECT count(*) FROM listed))::INT
               + (count(*) FILTER (trade_date >= DATE '2025-06-19') = 0)::INT
               + (count(*) FILTER (high < low) > 0)::INT AS checks_failed
    FROM stored
)
SELECT *, (symbols_failed + checks_failed > 0)::INT AS exit_code FROM totals
