WITH files AS (
    SELECT file_id, regexp_replace(split_part(file_path, '/', -1), '\.csv$', '') AS symbol,
           string_split(replace(regexp_replace(body, '^\x{FEFF}', ''), e'\r\n', e'\n'), e'\n') AS lines,
           string_split(lines[1], ',') AS names,
           ['Date', 'Open', 'High', 'Low', 'Close', 'Volume'] AS wanted
    FROM price_files
),
cut AS (
    SELECT *, string_split(line, ',') AS fields,
           [fields[list_position(names, name)] FOR name IN wanted] AS texts,
           [if(regexp_full_match(t, '-?\d+(\.\d+)?'), t, NULL) FOR t IN texts] AS numbers,
           [TRY_CAST(t AS DECIMAL(14, 4)) FOR t IN numbers[2:5]] AS prices,
           TRY_CAST(split_part(numbers[6], '.', 1) AS BIGINT) AS shares,
           TRY_CAST(regexp_extract(texts[1], '^\d{4}-\d\d-\d\d') AS DATE) AS day,
           CASE WHEN len(fields) <> len(names) THEN 'malformed'
                WHEN list_has_any(texts[2:5], ['', 'null', 'NaN']) THEN 'incomplete'
                WHEN list_count(prices) = 4 AND shares IS NOT NULL AND day IS NOT NULL THEN 'ok'
                ELSE 'malformed' END AS status
    FROM (
        SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM files WHERE list_has_all(names, wanted)
    )
    WHERE line_no > 1 AND line <> ''
)
SELECT file_id, line_no::INT AS line_no, status, symbol,
       unnest(if(status = 'ok', {'trade_date': day, 'open': prices[1], 'high': prices[2],
                                 'low': prices[3], 'close': prices[4], 'volume': shares}, NULL))
FROM cut
