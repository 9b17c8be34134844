SELECT session_id,
       max(level_no) FILTER (column_name = 'month_name') AS month_no,
       max(level_no) FILTER (column_name = 'operating_systems') AS operating_systems_no,
       max(level_no) FILTER (column_name = 'browser') AS browser_no,
       max(level_no) FILTER (column_name = 'region_code') AS region_code_no,
       max(level_no) FILTER (column_name = 'traffic_type') AS traffic_type_no,
       max(level_no) FILTER (column_name = 'visitor_type') AS visitor_type_no,
       max(weekend)::INT AS weekend_flag, max(web_sessions.revenue)::INT AS revenue_flag
FROM web_sessions LEFT JOIN @level_cells USING (session_id) LEFT JOIN @numbered_levels USING (column_name, level)
GROUP BY session_id
