SELECT symbol, latest_date, start_date, start_date > end_date AS skipped,
       if(skipped, NULL, start_date::VARCHAR) AS request_start,
       if(skipped, NULL, (end_date + 1)::VARCHAR) AS request_end
FROM ranges
