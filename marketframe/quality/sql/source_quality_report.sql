WITH sources AS (
    SELECT source_name, count(*) AS size,
           (SELECT count(*) FROM dim_stock d
            WHERE NOT EXISTS (FROM batches WHERE source_name = b.source_name AND symbol = d.symbol))
               AS uncovered,
           DATE '2025-06-26' - max(trade_date) AS age,
           count(*) FILTER (list_count([quoted.open, quoted.high, quoted.low, quoted.close]) < 4) AS partial,
           count(*) FILTER (quoted.high < quoted.low) AS inverted,
           count(*) FILTER (occurrence = 2) AS repeated
    FROM (
        SELECT *, row_number() OVER (PARTITION BY source_name, symbol, trade_date) AS occurrence
        FROM batches
    ) b
    GROUP BY source_name
)
SELECT source_name, check_name, if(passed, 'PASS', 'FAIL') AS status, observed
FROM (
    SELECT source_name,
           unnest(['fact_table_not_empty', 'every_ticker_has_data', 'freshness', 'no_null_ohlc',
                   'high_low_sanity', 'no_duplicate_rows']) AS check_name,
           unnest([size > 0, uncovered = 0, age <= 7, partial = 0, inverted = 0, repeated = 0]) AS passed,
           unnest([size, uncovered, age, partial, inverted, repeated]) AS observed
    FROM sources
)
