-- Every level with its position in level order and its number of sessions; declared months always appear.
SELECT column_name, column_no, level,
       row_number() OVER (PARTITION BY column_name ORDER BY code, level)::INT AS level_no, sum(n)::BIGINT AS n
FROM (SELECT column_name, column_no, level, code, 1 AS n FROM @level_cells
      UNION ALL SELECT 'month_name', 11, month_name, month_no, 0 FROM @declared_months)
GROUP BY column_name, column_no, level, code
