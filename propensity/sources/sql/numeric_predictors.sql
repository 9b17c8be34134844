-- The numeric predictors with their positions in the table.
SELECT unnest(['administrative', 'administrative_duration', 'informational', 'informational_duration',
               'product_related', 'product_related_duration', 'bounce_rates', 'exit_rates', 'page_values',
               'special_day']) AS column_name,
       unnest(range(1, 11)) AS column_no
