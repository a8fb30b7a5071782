WITH answers AS (
    SELECT symbol, bool_or(failed) AS failed,
           count(DISTINCT bar_id) FILTER (NOT complete) AS dropped,
           count(DISTINCT trade_date) FILTER (complete AND NOT failed) AS inserted,
           min(trade_date || ': ' || CASE WHEN open + high + low + close IS NULL THEN 'price out of range'
                                          WHEN quoted.volume IS NULL THEN 'volume missing'
                                          WHEN volume IS NULL THEN 'volume out of range' END)
               FILTER (complete) AS error_text
    FROM fetched GROUP BY symbol
)
SELECT symbol, start_date,
       CASE WHEN start_date > end_date THEN 'skipped' WHEN failed THEN 'failed'
            WHEN inserted > 0 THEN 'loaded' ELSE 'empty' END AS status,
       coalesce(dropped, 0) AS dropped_bars, coalesce(inserted, 0) AS rows_inserted, error_text
FROM ranges LEFT JOIN answers USING (symbol)
