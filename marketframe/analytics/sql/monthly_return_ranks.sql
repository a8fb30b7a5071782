WITH months AS (
    SELECT symbol, date_trunc('month', trade_date)::DATE AS month_start,
           (arg_max(close, trade_date) * 10000)::HUGEINT AS c
    FROM facts WHERE close > 0 GROUP BY ALL
),
changes AS (
    SELECT m.symbol, m.month_start,
           (sign(m.c - p.c) * ((abs(m.c - p.c) * 2000000 + p.c) // (2 * p.c)) * 0.0001)::DECIMAL(22, 4)
               AS return_pct
    FROM months m JOIN months p ON p.symbol = m.symbol AND p.month_start + INTERVAL 1 MONTH = m.month_start
)
SELECT *, rank() OVER (PARTITION BY month_start ORDER BY return_pct DESC) AS rank_no,
       (1 + 10 * (rank_no - 1) // count(*) OVER (PARTITION BY month_start))::INT AS decile
FROM changes
