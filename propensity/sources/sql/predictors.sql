-- All predictors with their positions in the table.
SELECT * FROM @numeric_predictors
UNION ALL
SELECT unnest(['month_name', 'operating_systems', 'browser', 'region_code', 'traffic_type', 'visitor_type',
               'weekend']),
       unnest(range(11, 18))
