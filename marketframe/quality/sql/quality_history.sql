WITH days AS (
    SELECT symbol, exchange,
           unnest(generate_series(min(make_timestamp(epoch_us(ingested_at))::DATE), DATE '2025-06-26',
                                  INTERVAL 1 DAY))::DATE AS day
    FROM facts GROUP BY symbol, exchange
),
states AS (
    SELECT symbol, exchange, day, day - max(trade_date) > 7 AS stale, count(*) AS row_count,
           count(*) FILTER (open + high + low + close IS NULL) AS null_price_rows,
           count(*) FILTER (high < low) AS inverted_rows
    FROM days JOIN raw_prices USING (symbol)
    WHERE make_timestamp(epoch_us(ingested_at))::DATE <= day
    GROUP BY symbol, exchange, day
)
SELECT exchange, day, count(*) FILTER (stale) AS stale_symbols, count(*) AS symbols,
       sum(row_count)::BIGINT AS row_count, sum(null_price_rows)::BIGINT AS null_price_rows,
       sum(inverted_rows)::BIGINT AS inverted_rows
FROM states GROUP BY exchange, day
