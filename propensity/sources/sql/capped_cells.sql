-- The numeric cells, with the long-tailed columns capped at their 99th percentile.
SELECT session_id, revenue, column_name, if(is_long_tailed AND value > cap, cap, value) AS value
FROM (SELECT *, quantile_cont(value, 99e-2) OVER (PARTITION BY column_name) AS cap,
             column_name IN ('administrative_duration', 'informational', 'product_related',
                             'product_related_duration') AS is_long_tailed
      FROM @numeric_cells)
