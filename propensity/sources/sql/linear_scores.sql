-- Every session scored by every stored linear model.
WITH features AS (
    SELECT session_id, column_name AS term, value, 0 AS is_level FROM @numeric_cells
    UNION ALL SELECT session_id, column_name || '=' || level, 1, 1 FROM @level_cells
    UNION ALL SELECT session_id, 'intercept', 1, 0 FROM web_sessions),
sums AS (
    SELECT model_name, session_id, sum(coefficient * value) AS margin, sum(is_level) AS known_levels
    FROM features JOIN linear_terms USING (term) GROUP BY model_name, session_id)
SELECT model_name, session_id,
       CASE WHEN NOT is_scorable THEN 'missing' WHEN known_levels = 7 THEN 'scored' ELSE 'unknown_level' END AS status,
       CASE WHEN status = 'scored' THEN 1 / (1 + exp(least(-margin, 709))) END AS score
FROM (SELECT * FROM @checked_sessions, (SELECT DISTINCT model_name FROM linear_terms))
LEFT JOIN sums USING (model_name, session_id)
