WITH cells AS MATERIALIZED (
    SELECT session_id, revenue, column_name, value FROM @capped_cells
    UNION ALL SELECT session_id, revenue, 'month_name', month_no FROM @checked_sessions),
points AS (
    SELECT x_column, y_column, a.revenue, a.value AS x, b.value AS y,
           min(x) OVER pair AS x_low, max(x) OVER pair AS x_high, min(y) OVER pair AS y_low, max(y) OVER pair AS y_high
    FROM (VALUES ('product_related_duration', 'product_related'), ('special_day', 'product_related_duration'),
                 ('informational_duration', 'administrative_duration'),
                 ('product_related_duration', 'administrative_duration'), ('administrative_duration', 'month_name'))
         AS pairs (x_column, y_column)
    JOIN cells AS a ON a.column_name = x_column
    JOIN cells AS b ON b.column_name = y_column AND b.session_id = a.session_id
    WHERE a.value IS NOT NULL AND b.value IS NOT NULL AND a.revenue IS NOT NULL
    WINDOW pair AS (PARTITION BY x_column, y_column))
SELECT x_column, y_column,
       if(x_low = x_high, 1, least(50, 1 + floor(50 * (x - x_low) / (x_high - x_low))))::INT AS x_bin,
       CASE WHEN y_column = 'month_name' THEN y WHEN y_low = y_high THEN 1
            ELSE least(50, 1 + floor(50 * (y - y_low) / (y_high - y_low))) END::INT AS y_bin,
       revenue, count(*) AS n
FROM points GROUP BY ALL
