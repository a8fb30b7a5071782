-- Named subqueries for the statements in each area's sql folder, in DuckDB's dialect.
-- DuckDB divides decimals as floats, so the metrics are rounded in whole ten-thousandths.
WITH
entries AS (
    SELECT * FROM instrument_list WHERE symbol || company_name || sector || exchange IS NOT NULL
),
listed AS (
    SELECT * FROM entries QUALIFY entry_id = max(entry_id) OVER (PARTITION BY symbol)
),
feed AS (
    SELECT bar_id, symbol, bar_time, received_at, dividend, split_ratio,
           make_timestamp(epoch_us(bar_time) + utc_offset_min::BIGINT * 60000000)::DATE AS trade_date,
           {'high': if(isnan(b.high), NULL, b.high), 'low': if(isnan(b.low), NULL, b.low),
            'close': b.close, 'volume': if(isnan(b.volume), NULL, b.volume)} AS quoted,
           coalesce(NOT (isnan(b.open) OR isnan(b.high) OR isnan(b.low) OR isnan(b.close)), false)
               AS complete,
           TRY_CAST(COLUMNS('^(open|high|low|close)$')::VARCHAR AS DECIMAL(14, 4)),
           TRY_CAST(trunc(b.volume) AS BIGINT) AS volume
    FROM feed_bars b
),
usable_feed AS (
    SELECT * FROM feed WHERE open + high + low + close + volume IS NOT NULL
),
batches AS (
    SELECT row_id, batch_id, source_name, symbol, trade_date, volume, delivered_at,
           {'open': if(isnan(b.open), NULL, b.open), 'high': if(isnan(b.high), NULL, b.high),
            'low': if(isnan(b.low), NULL, b.low), 'close': if(isnan(b.close), NULL, b.close)} AS quoted,
           TRY_CAST(COLUMNS('^(open|high|low|close)$')::VARCHAR AS DECIMAL(14, 4))
    FROM price_batches b
),
ranges AS (
    SELECT symbol, max(trade_date) AS latest_date,
           coalesce(latest_date + 1, DATE '2024-06-26') AS start_date, DATE '2025-06-26' AS end_date
    FROM listed LEFT JOIN raw_prices USING (symbol)
    GROUP BY symbol
),
fetched AS (
    SELECT *, bool_or(complete AND open + high + low + close + volume IS NULL)
                  OVER (PARTITION BY symbol) AS failed
    FROM feed JOIN ranges USING (symbol)
    WHERE trade_date BETWEEN start_date AND end_date
),
landed AS (
    SELECT DISTINCT ON (symbol, trade_date) symbol, trade_date, open, high, low, close, volume
    FROM fetched WHERE complete AND NOT failed ORDER BY bar_id
),
metrics AS (
    SELECT * EXCLUDE (c, p, total, n, place),
           (sign((c - p) * p) * ((abs(c - p) * 2000000 + abs(p)) // nullif(2 * abs(p), 0))
               * 0.0001)::DECIMAL(10, 4) AS daily_return_pct,
           if(place >= 7, sign(total) * ((2 * abs(total) + n) // nullif(2 * n, 0)) * 0.0001, NULL)
               ::DECIMAL(14, 4) AS ma_7
    FROM (
        SELECT *, lag(c) OVER w AS p, sum(c) OVER w AS total, count(c) OVER w AS n,
               row_number() OVER w AS place
        FROM (SELECT *, (close * 10000)::HUGEINT AS c FROM raw_prices)
        WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS 6 PRECEDING)
    )
),
facts AS (
    SELECT * FROM metrics JOIN dim_stock USING (symbol)
),
daily_returns AS (
    SELECT *, (daily_return_pct * 10000)::BIGINT AS ticks FROM facts WHERE daily_return_pct IS NOT NULL
),
chosen AS (
    SELECT request_id, symbol, start_date, end_date
    FROM dashboard_requests JOIN dim_stock ON sectors IS NULL OR list_contains(sectors, sector)
    QUALIFY if(picked_labels IS NULL,
               row_number() OVER (PARTITION BY request_id ORDER BY lower(company_name), symbol) <= 5,
               list_contains(picked_labels, company_name || ' (' || symbol || ')'))
),
selected AS (
    SELECT * FROM chosen JOIN facts USING (symbol)
    WHERE start_date IS NULL OR end_date IS NULL OR trade_date BETWEEN start_date AND end_date
)
