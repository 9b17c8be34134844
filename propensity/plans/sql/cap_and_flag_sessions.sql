WITH capped AS (
    SELECT session_id, column_name, if(value > cap, cap, value) AS value
    FROM (SELECT *, quantile_cont(value, 99e-2) OVER (PARTITION BY column_name) AS cap FROM @numeric_cells))
SELECT session_id,
       max(value) FILTER (column_name = 'administrative_duration') AS administrative_duration,
       max(value) FILTER (column_name = 'informational') AS informational,
       max(value) FILTER (column_name = 'product_related') AS product_related,
       max(value) FILTER (column_name = 'product_related_duration') AS product_related_duration,
       CASE WHEN administrative_duration > -1 THEN ln(1 + administrative_duration) END AS log_duration,
       if(isfinite(page_values), page_values > 12, NULL)::INT AS page_values_high,
       (product_related > 38)::INT AS product_related_high
FROM capped JOIN (SELECT session_id, page_values FROM web_sessions) USING (session_id)
GROUP BY session_id, page_values
