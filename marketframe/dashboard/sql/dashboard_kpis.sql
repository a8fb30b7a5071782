WITH totals AS (
    SELECT request_id, count(DISTINCT symbol) AS symbols_shown, max(trade_date) AS latest_date,
           (sum(daily_return_pct) * 10000)::HUGEINT AS ticks, nullif(count(daily_return_pct), 0) AS n
    FROM selected GROUP BY request_id
)
SELECT request_id, symbols_shown, latest_date, ticks / n / 10000 AS mean_return_pct,
       coalesce((sign(ticks) * ((abs(ticks) + 50 * n) // (100 * n)) * 0.01)::DECIMAL(18, 2) || '%', '—')
           AS mean_return_text
FROM totals
