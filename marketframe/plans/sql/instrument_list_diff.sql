WITH compared AS (
    SELECT symbol, l.entry_id IS NULL AS unlisted, d.updated_at IS NULL AS added,
           nullif(concat_ws(',', if(l.company_name <> d.company_name, 'company_name', NULL),
                            if(l.sector <> d.sector, 'sector', NULL),
                            if(l.exchange <> d.exchange, 'exchange', NULL)), '') AS changed_fields
    FROM listed l FULL JOIN dim_stock d USING (symbol)
)
SELECT symbol,
       CASE WHEN added THEN 'added' WHEN unlisted THEN 'unlisted'
            WHEN changed_fields IS NULL THEN 'unchanged' ELSE 'changed' END AS change_type,
       changed_fields,
       (SELECT count(*) FROM raw_prices r WHERE r.symbol = c.symbol) AS stored_rows
FROM compared c
