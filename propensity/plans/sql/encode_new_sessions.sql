WITH records AS (
    SELECT *, [month_name, operating_systems::TEXT, browser::TEXT, region_code::TEXT, traffic_type::TEXT,
               visitor_type] AS levels
    FROM @export_records
), cells AS (
    SELECT line_id, session_id, weekend, revenue, column_name, column_no, levels[column_no - 10] AS level
    FROM records, (SELECT * FROM @predictors WHERE column_no BETWEEN 11 AND 16)
), coded AS (
    SELECT line_id, session_id, weekend, revenue, list(level_no ORDER BY column_no) AS numbers,
           coalesce(list(column_name || '=' || level ORDER BY column_no)
                    FILTER (column_no > 11 AND level IS NOT NULL AND level_no IS NULL), []) AS unseen_levels,
           count(level) AS n_given
    FROM cells LEFT JOIN @numbered_levels USING (column_name, column_no, level)
    GROUP BY line_id, session_id, weekend, revenue
)
SELECT line_id, session_id, numbers[1] AS month_no, numbers[2] AS operating_systems_no, numbers[3] AS browser_no,
       numbers[4] AS region_code_no, numbers[5] AS traffic_type_no, numbers[6] AS visitor_type_no,
       weekend::INT AS weekend_flag, revenue::INT AS revenue_flag, unseen_levels,
       CASE WHEN n_given < 6 OR month_no IS NULL OR weekend IS NULL THEN 'missing'
            WHEN len(unseen_levels) > 0 THEN 'unknown_level' ELSE 'encoded' END AS status
FROM coded
