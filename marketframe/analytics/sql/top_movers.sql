SELECT exchange, trade_date, if(ticks > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY exchange, trade_date, ticks > 0
                           ORDER BY abs(ticks) DESC, symbol))::INT AS rank_no,
       symbol, company_name, daily_return_pct
FROM daily_returns WHERE ticks <> 0
QUALIFY rank_no <= 5
