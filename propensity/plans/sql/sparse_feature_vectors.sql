WITH features AS (
    SELECT name, (row_number() OVER (ORDER BY column_no, place) - 1)::INT AS position,
           (count(*) OVER ())::INT AS n_features
    FROM (SELECT column_name AS name, column_no, 0 AS place FROM @numeric_predictors
          UNION ALL SELECT column_name || '=' || level, column_no, level_no
                    FROM @numbered_levels WHERE level_no > 1 OR column_name = 'month_name'
          UNION ALL SELECT DISTINCT 'shop_id=' || shop_id, 18, shop_id
                    FROM web_sessions WHERE shop_id > (SELECT min(shop_id) FROM web_sessions))
), entries AS (
    SELECT session_id, column_name AS name, value FROM @numeric_cells WHERE value <> 0
    UNION ALL SELECT session_id, column_name || '=' || level, 1 FROM @level_cells
    UNION ALL SELECT session_id, 'shop_id=' || shop_id, 1 FROM web_sessions
)
SELECT session_id, split_name, revenue::INT AS label, n_features,
       list(position ORDER BY position) AS feature_positions, list(value ORDER BY position) AS feature_values,
       list(name ORDER BY position) AS feature_names
FROM @session_splits JOIN entries USING (session_id) JOIN features USING (name)
GROUP BY session_id, split_name, revenue, n_features
