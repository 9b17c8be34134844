SELECT column_name, level, class AS revenue, count(*) FILTER (cells.revenue = class) AS n, n / count(*) AS share
FROM (SELECT *, unnest([false, true]) AS class FROM @level_cells) AS cells
WHERE cells.revenue IS NOT NULL GROUP BY column_name, level, class
