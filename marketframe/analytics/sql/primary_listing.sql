WITH listings AS (
    SELECT *, first_value(symbol) OVER (PARTITION BY company_name ORDER BY total_volume DESC, symbol)
                  AS primary_symbol
    FROM (
        SELECT symbol, company_name, coalesce(sum(volume) FILTER (volume > 0), 0)::BIGINT AS total_volume
        FROM dim_stock LEFT JOIN raw_prices USING (symbol) GROUP BY ALL
    )
    QUALIFY count(*) OVER (PARTITION BY company_name) > 1
)
SELECT l.*, count(p.id) AS shared_days, avg(100 * abs(own.close - p.close) / p.close) AS mean_gap_pct
FROM listings l
LEFT JOIN raw_prices own ON own.symbol = l.symbol AND own.close > 0
LEFT JOIN raw_prices p ON p.symbol = primary_symbol AND p.trade_date = own.trade_date AND p.close > 0
GROUP BY ALL
