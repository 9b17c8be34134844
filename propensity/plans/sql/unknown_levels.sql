SELECT model_name, column_name, level, count(*) AS n_sessions, min(session_id) AS first_session_id
FROM (SELECT *, column_name || '=' || level AS term FROM @level_cells, (SELECT DISTINCT model_name FROM linear_terms))
ANTI JOIN linear_terms USING (model_name, term)
GROUP BY model_name, column_name, level
