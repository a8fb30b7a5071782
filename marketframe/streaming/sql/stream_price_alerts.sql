WITH baselines AS (
    SELECT symbol, max(trade_date) AS stored_date, arg_max(close, trade_date) AS stored_close
    FROM raw_prices WHERE close > 0 GROUP BY symbol
)
SELECT DISTINCT ON (symbol, trade_date) symbol, trade_date, bar_id, stored_close, close,
       100 * (close - stored_close) / stored_close AS move_pct
FROM feed JOIN baselines USING (symbol)
WHERE trade_date > stored_date AND abs(close - stored_close) * 20 >= stored_close
ORDER BY bar_id
