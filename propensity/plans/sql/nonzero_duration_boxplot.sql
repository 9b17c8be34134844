WITH cells AS MATERIALIZED (
    SELECT 'log_duration' AS column_name, ln(administrative_duration) AS value FROM web_sessions
    WHERE isfinite(administrative_duration) AND administrative_duration > 0),
hinges AS (
    SELECT column_name, len(v) AS n, (n + 3) // 2 AS depth,
           (v[depth // 2] + v[(depth + 1) // 2]) / 2 AS lower_hinge,
           (v[(n + 1) // 2] + v[n // 2 + 1]) / 2 AS median,
           (v[-(depth // 2)] + v[-((depth + 1) // 2)]) / 2 AS upper_hinge,
           lower_hinge - 1.5 * (upper_hinge - lower_hinge) AS lower_fence,
           upper_hinge + 1.5 * (upper_hinge - lower_hinge) AS upper_fence
    FROM (SELECT column_name, list(value ORDER BY value) AS v FROM cells GROUP BY column_name))
SELECT column_name, n,
       min(value) FILTER (value >= lower_fence) AS lower_whisker, lower_hinge, median, upper_hinge,
       max(value) FILTER (value <= upper_fence) AS upper_whisker,
       count(*) FILTER (value < lower_fence OR value > upper_fence) AS n_outliers
FROM cells JOIN hinges USING (column_name) GROUP BY ALL
