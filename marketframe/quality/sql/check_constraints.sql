WITH counts AS (
    UNPIVOT (
        SELECT 'instrument_list' AS table_name,
               count(*) - count(symbol) AS symbol_not_null,
               count(*) - count(company_name) AS company_name_not_null,
               count(*) - count(sector) AS sector_not_null,
               count(*) - count(exchange) AS exchange_not_null,
               count(symbol) FILTER (n > 1) AS primary_key
        FROM (SELECT *, count(*) OVER (PARTITION BY symbol) AS n FROM instrument_list)
    ) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME rule_name VALUE violating_rows
),
batch_counts AS (
    UNPIVOT (
        SELECT 'price_batches' AS table_name,
               count(*) - count(symbol) AS symbol_not_null,
               count(*) - count(trade_date) AS trade_date_not_null,
               count(symbol || trade_date) FILTER (n > 1) AS primary_key,
               count(symbol) FILTER (symbol NOT IN (SELECT symbol FROM dim_stock)) AS foreign_key
        FROM (SELECT *, count(*) OVER (PARTITION BY symbol, trade_date) AS n FROM price_batches)
    ) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME rule_name VALUE violating_rows
)
SELECT *, violating_rows = 0 AS passed FROM (FROM counts UNION ALL FROM batch_counts)
