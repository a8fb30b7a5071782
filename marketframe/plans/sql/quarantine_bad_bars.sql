SELECT * FROM (
    SELECT id, unnest([
               if(symbol NOT IN (SELECT symbol FROM dim_stock), 'untracked_symbol', NULL),
               if(open + high + low + close IS NULL, 'null_price', NULL),
               if(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0, 'non_positive_price', NULL),
               if(high < low, 'high_below_low', NULL),
               if(low <= high AND (open < low OR open > high OR close < low OR close > high),
                  'outside_range', NULL),
               if(volume >= 0, NULL, 'bad_volume')
           ]) AS reason,
           symbol, trade_date
    FROM raw_prices
)
WHERE reason IS NOT NULL
