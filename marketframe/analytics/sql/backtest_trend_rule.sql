WITH days AS (
    SELECT symbol, trade_date, open, close, ma_7,
           lead(open) OVER (PARTITION BY symbol ORDER BY trade_date) AS next_open
    FROM facts WHERE open > 0 AND close > 0
),
ends AS (
    SELECT symbol, arg_min(open, trade_date) AS first_open, arg_max(close, trade_date) AS last_close
    FROM days GROUP BY symbol
),
deals AS (
    SELECT symbol, trade_date, next_open AS price, close > ma_7 AS buys
    FROM days WHERE close <> ma_7 AND next_open IS NOT NULL
    QUALIFY buys <> lag(buys, 1, false) OVER (PARTITION BY symbol ORDER BY trade_date)
),
round_trips AS (
    SELECT symbol, price AS bought_at,
           coalesce(lead(price) OVER (PARTITION BY symbol ORDER BY trade_date), last_close) AS sold_at
    FROM deals JOIN ends USING (symbol)
    QUALIFY buys
)
SELECT symbol, count(bought_at) AS trades, count(*) FILTER (sold_at > bought_at) AS winning_trades,
       coalesce(product(sold_at::DOUBLE / bought_at::DOUBLE), 1) AS rule_growth,
       last_close::DOUBLE / first_open::DOUBLE AS hold_growth
FROM ends LEFT JOIN round_trips USING (symbol)
GROUP BY symbol, first_open, last_close
