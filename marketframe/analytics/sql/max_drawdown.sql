WITH falls AS (
    SELECT symbol, trade_date, close, max(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS peak,
           100 * (((peak - close) * 10000)::BIGINT / (peak * 10000)::BIGINT) AS drawdown_pct
    FROM facts WHERE close > 0
),
worst AS (
    SELECT DISTINCT ON (symbol) *, if(drawdown_pct > 0, trade_date, NULL) AS trough_date
    FROM falls ORDER BY drawdown_pct DESC, trade_date
)
SELECT symbol, w.drawdown_pct,
       max(f.trade_date) FILTER (f.trade_date < trough_date AND f.close = w.peak) AS peak_date,
       trough_date,
       min(f.trade_date) FILTER (f.trade_date > trough_date AND f.close >= w.peak) AS recovery_date
FROM worst w JOIN falls f USING (symbol)
GROUP BY ALL
