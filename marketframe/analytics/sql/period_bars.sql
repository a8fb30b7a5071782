SELECT symbol, period_type, date_trunc(period_type, trade_date)::DATE AS period_start,
       arg_min(open, trade_date) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, trade_date) AS close, sum(volume)::BIGINT AS volume, count(*)::INT AS trading_days
FROM (
    SELECT *, unnest(['week', 'month']) AS period_type
    FROM facts WHERE open + high + low + close IS NOT NULL
)
GROUP BY ALL
