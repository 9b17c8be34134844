WITH names AS (SELECT column_name FROM @predictors UNION ALL VALUES ('weights'), ('revenue')),
cells AS (
    SELECT column_name, text, column_name NOT IN ('month_name', 'visitor_type') AS is_number
    FROM (SELECT COLUMNS(* EXCLUDE (session_id, shop_id, ended_at))::TEXT FROM web_sessions)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*))))
SELECT coalesce(names.column_name, 'total') AS column_name, count(is_number) AS n_cells,
       count(is_number) - count(text) AS n_null,
       count(*) FILTER (is_number AND NOT isfinite(try_cast(text AS DOUBLE))) AS n_not_finite,
       count(text) FILTER (cells.column_name = 'month_name' AND month_no IS NULL) AS n_undeclared,
       n_null + n_not_finite + n_undeclared AS n_missing
FROM names LEFT JOIN cells USING (column_name) LEFT JOIN @declared_months ON month_name = text
GROUP BY ROLLUP (names.column_name)
