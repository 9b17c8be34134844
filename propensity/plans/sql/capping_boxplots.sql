WITH capped AS (
    SELECT column_name, value, least(value, quantile_cont(value, 99e-2) OVER (PARTITION BY column_name)) AS lowered
    FROM @numeric_cells
    WHERE value IS NOT NULL
      AND column_name IN ('administrative_duration', 'informational', 'product_related', 'product_related_duration')),
cells AS MATERIALIZED (
    SELECT if(is_logged, 'log_duration', column_name) AS series_name, stage,
           CASE WHEN is_logged THEN ln(1 + staged) ELSE staged END AS value
    FROM (SELECT column_name, column_name = 'administrative_duration' AS is_logged,
                 unnest(['before', 'after']) AS stage, unnest([value, lowered]) AS staged FROM capped)
    WHERE NOT is_logged OR staged > -1),
hinges AS (
    SELECT series_name, stage, len(v) AS n, (n + 3) // 2 AS depth,
           (v[depth // 2] + v[(depth + 1) // 2]) / 2 AS lower_hinge,
           (v[(n + 1) // 2] + v[n // 2 + 1]) / 2 AS median,
           (v[-(depth // 2)] + v[-((depth + 1) // 2)]) / 2 AS upper_hinge,
           lower_hinge - 1.5 * (upper_hinge - lower_hinge) AS lower_fence,
           upper_hinge + 1.5 * (upper_hinge - lower_hinge) AS upper_fence
    FROM (SELECT series_name, stage, list(value ORDER BY value) AS v FROM cells GROUP BY ALL))
SELECT series_name, stage, n,
       min(value) FILTER (value >= lower_fence) AS lower_whisker, lower_hinge, median, upper_hinge,
       max(value) FILTER (value <= upper_fence) AS upper_whisker,
       count(*) FILTER (value < lower_fence OR value > upper_fence) AS n_outliers
FROM cells JOIN hinges USING (series_name, stage) GROUP BY ALL
