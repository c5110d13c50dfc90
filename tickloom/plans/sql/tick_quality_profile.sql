WITH sent AS (
    SELECT *, [price_data.open, price_data.high, price_data.low, price_data.close, price_data.volume] AS numbers
    FROM ${flat_ticks}
),
checked AS (
    SELECT CAST(arrived_at AS DATE) AS trade_date,
           unnest(['no_symbol', 'bad_time', 'future_time', 'missing_number', 'nan_or_infinite',
                   'price_not_positive', 'outside_range']) AS check_name,
           unnest([symbol IS NULL OR symbol = '',
                   event_time IS NULL,
                   event_time > arrived_at,
                   list_count(numbers) < 5,
                   list_count(numbers) > list_count([open, high, low, close, volume]),
                   open <= 0 OR high <= 0 OR low <= 0 OR close <= 0,
                   list_count([open, high, low, close]) = 4
                       AND (open > high OR close > high OR open < low OR close < low)]) AS failed
    FROM sent
)
SELECT trade_date, check_name, count(*) AS tick_count, count(*) FILTER (failed) AS failed_count
FROM checked
GROUP BY trade_date, check_name
