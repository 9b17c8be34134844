SELECT session_id,
       numbers || list_transform(indicators, lambda i: (levels[i.column_no - 10] = i.level)::INT::DOUBLE) AS features,
       revenue::INT AS label
FROM @complete_sessions,
     (SELECT list({'column_no': column_no, 'level': level} ORDER BY column_no, level_no) AS indicators
      FROM @numbered_levels WHERE level_no > 1 OR column_name = 'month_name')
