WITH assessed AS (
    SELECT batch_id, min(source_name) AS source_name, count(*) AS row_count,
           nullif(concat_ws(',', if(bool_or(symbol IS NULL), 'null_symbol', NULL),
                            if(bool_or(trade_date IS NULL), 'null_trade_date', NULL),
                            if(bool_or(oversized), 'price_out_of_range', NULL)), '') AS reasons,
           min(row_id) FILTER (symbol IS NULL OR trade_date IS NULL OR oversized) AS first_bad_row_id
    FROM (
        SELECT *, list_count([open, high, low, close])
                      < list_count([quoted.open, quoted.high, quoted.low, quoted.close]) AS oversized
        FROM batches
    )
    GROUP BY batch_id
),
winners AS (
    SELECT DISTINCT ON (symbol, trade_date) batch_id
    FROM batches JOIN assessed USING (batch_id) ANTI JOIN raw_prices USING (symbol, trade_date)
    WHERE reasons IS NULL
    ORDER BY row_id
)
SELECT batch_id, source_name, row_count, coalesce(n, 0) AS new_rows, reasons, first_bad_row_id,
       CASE WHEN reasons IS NOT NULL THEN 'rejected' WHEN n > 0 THEN 'accepted' ELSE 'redundant' END AS status
FROM assessed LEFT JOIN (SELECT batch_id, count(*) AS n FROM winners GROUP BY batch_id) USING (batch_id)
