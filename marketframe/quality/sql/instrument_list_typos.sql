WITH uses AS (
    SELECT unnest(['symbol', 'sector', 'exchange']) AS field, unnest([symbol, sector, exchange]) AS value,
           entry_id
    FROM (FROM instrument_list UNION ALL BY NAME FROM dim_stock)
)
SELECT field, value,
       first_value(value) OVER (PARTITION BY field, lower(regexp_replace(value, '[\s\p{Z}]', '', 'g'))
                                ORDER BY count(*) - count(entry_id) DESC, count(entry_id) DESC, value)
           AS usual_value,
       count(entry_id) AS entries
FROM uses WHERE value IS NOT NULL
GROUP BY field, value
QUALIFY count(entry_id) > 0 AND value <> usual_value
