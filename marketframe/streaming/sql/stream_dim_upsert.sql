SELECT symbol, company_name, sector, exchange, entry_id AS last_entry_id,
       (SELECT count(*) FROM entries WHERE symbol = l.symbol) AS edits
FROM listed l
UNION ALL
SELECT symbol, company_name, sector, exchange, NULL, 0 FROM dim_stock ANTI JOIN listed USING (symbol)
