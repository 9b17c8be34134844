-- One row per session and present category; sorting by code and level gives level order.
SELECT session_id, revenue, is_scorable, column_name, column_no, levels[column_no - 10] AS level,
       CASE column_name WHEN 'month_name' THEN month_no WHEN 'visitor_type' THEN 0 ELSE level::BIGINT END AS code
FROM @checked_sessions, (SELECT * FROM @predictors WHERE column_no > 10)
WHERE levels[column_no - 10] IS NOT NULL
