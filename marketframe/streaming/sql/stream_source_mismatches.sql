SELECT DISTINCT ON (row_id) row_id, b.symbol, b.trade_date, b.close AS batch_close, bar_id,
       f.close AS feed_close,
       CASE WHEN bar_id IS NULL THEN 'unmatched'
            WHEN abs(b.close - f.close) * 100 > abs(f.close) THEN 'mismatch' ELSE 'match' END AS verdict
FROM batches b
LEFT JOIN feed f ON f.symbol = b.symbol AND f.trade_date = b.trade_date AND f.close IS NOT NULL
    AND abs(epoch_us(received_at) - epoch_us(delivered_at)) <= 7 * 24 * 3600000000
WHERE b.symbol IS NOT NULL AND b.trade_date IS NOT NULL AND b.close IS NOT NULL
ORDER BY bar_id DESC
