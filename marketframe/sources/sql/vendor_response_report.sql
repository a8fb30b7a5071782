WITH frames AS (
    SELECT *, [h.field FOR h IN header] AS fields, ['Open', 'High', 'Low', 'Close', 'Volume'] AS names,
           [name FOR name IN names IF list_position(fields, name) IS NULL] AS lacking,
           [list_position(fields, name) FOR name IN names] AS places,
           [b FOR b IN frame IF len([1 FOR p IN places[:4] IF NOT isnan(b.cells[p])]) = 4] AS bars,
           [TRY_CAST(regexp_extract(b.stamp, '^\d{4}-\d\d-\d\d') AS DATE) FOR b IN bars] AS dates,
           [TRY_CAST(trunc(b.cells[places[5]]) AS BIGINT) FOR b IN bars] AS volumes,
           CASE WHEN list_count(dates) < len(bars) THEN 'no valid trade date'
                WHEN list_count(volumes) < len(bars) THEN 'no valid volume' END AS fault
    FROM vendor_responses
)
SELECT response_id, symbol,
       CASE WHEN error_text IS NOT NULL THEN 'error' WHEN coalesce(len(frame), 0) = 0 THEN 'empty'
            WHEN len(lacking) > 0 THEN 'missing_columns' WHEN fault IS NOT NULL THEN 'failed'
            ELSE 'ok' END AS status,
       CASE status WHEN 'error' THEN error_text WHEN 'failed' THEN fault
                   WHEN 'missing_columns' THEN array_to_string(lacking, ', ') END AS reason,
       if(status IN ('ok', 'failed'), len(frame) - len(bars), 0)::INT AS dropped_bars,
       if(status = 'ok', len(bars), 0)::INT AS kept_bars
FROM frames
