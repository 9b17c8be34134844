WITH cells AS MATERIALIZED (
    SELECT number.column_name, category.column_name AS group_column, level, value
    FROM @numeric_cells AS number JOIN @level_cells AS category USING (session_id)
    WHERE value IS NOT NULL AND (number.column_name, category.column_name) IN (
        ('administrative_duration', 'operating_systems'), ('administrative_duration', 'browser'),
        ('special_day', 'month_name'))),
hinges AS (
    SELECT column_name, group_column, level, len(v) AS n, (n + 3) // 2 AS depth,
           (v[depth // 2] + v[(depth + 1) // 2]) / 2 AS lower_hinge,
           (v[(n + 1) // 2] + v[n // 2 + 1]) / 2 AS median,
           (v[-(depth // 2)] + v[-((depth + 1) // 2)]) / 2 AS upper_hinge,
           lower_hinge - 1.5 * (upper_hinge - lower_hinge) AS lower_fence,
           upper_hinge + 1.5 * (upper_hinge - lower_hinge) AS upper_fence
    FROM (SELECT column_name, group_column, level, list(value ORDER BY value) AS v FROM cells GROUP BY ALL))
SELECT column_name, group_column, level, n,
       min(value) FILTER (value >= lower_fence) AS lower_whisker, lower_hinge, median, upper_hinge,
       max(value) FILTER (value <= upper_fence) AS upper_whisker,
       count(*) FILTER (value < lower_fence OR value > upper_fence) AS n_outliers
FROM cells JOIN hinges USING (column_name, group_column, level) GROUP BY ALL
