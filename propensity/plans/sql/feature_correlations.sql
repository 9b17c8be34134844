WITH indicators AS (
    SELECT column_name, level, column_name || '=' || level AS name
    FROM @numbered_levels WHERE level_no > 1 OR column_name = 'month_name'
), names AS (
    SELECT column_name AS name FROM @numeric_predictors UNION ALL SELECT name FROM indicators UNION ALL SELECT 'revenue'
), cells AS MATERIALIZED (
    SELECT session_id, column_name AS name, value FROM @numeric_cells WHERE value IS NOT NULL
    UNION ALL SELECT session_id, name, (held.level = indicators.level)::INT
              FROM @level_cells AS held JOIN indicators USING (column_name)
    UNION ALL SELECT session_id, 'revenue', revenue::INT FROM web_sessions WHERE revenue IS NOT NULL
), pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS n,
           if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
    FROM cells AS a JOIN cells AS b USING (session_id) GROUP BY ALL
)
SELECT column_a, column_b, coalesce(n, 0) AS n, correlation
FROM (SELECT a.name AS column_a, b.name AS column_b FROM names AS a, names AS b)
LEFT JOIN pairs USING (column_a, column_b)
