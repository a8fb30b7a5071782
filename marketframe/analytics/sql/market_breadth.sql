SELECT *, (sum(advancing - declining) OVER (PARTITION BY exchange ORDER BY trade_date))::BIGINT
              AS advance_decline_line
FROM (
    SELECT exchange, trade_date,
           count(*) FILTER (daily_return_pct > 0) AS advancing,
           count(*) FILTER (daily_return_pct < 0) AS declining,
           count(*) FILTER (daily_return_pct = 0) AS unchanged,
           count(*) FILTER (daily_return_pct IS NULL) AS no_return,
           count(*) FILTER (close > ma_7) AS above_ma_7
    FROM facts GROUP BY ALL
)
