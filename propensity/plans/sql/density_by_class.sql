WITH cells AS MATERIALIZED (
    SELECT column_name, revenue, value FROM @numeric_cells
    WHERE value IS NOT NULL AND revenue IS NOT NULL
      AND column_name IN ('special_day', 'product_related_duration', 'product_related')),
classes AS (
    SELECT column_name, revenue, count(*) AS n, if(min(value) = max(value), 0, stddev_samp(value)) AS sd,
           least(sd, (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) / 1.34) AS spread,
           0.9 * coalesce(nullif(spread, 0), nullif(sd, 0), nullif(abs(min(value)), 0), 1) * pow(n, -0.2) AS bandwidth,
           min(min(value)) OVER (PARTITION BY column_name) AS low,
           max(max(value)) OVER (PARTITION BY column_name) AS high
    FROM cells GROUP BY column_name, revenue),
grid AS (
    SELECT column_name, revenue, point_no::INT AS point_no, low + (point_no - 1) * ((high - low) / 511) AS x, bandwidth
    FROM classes, range(1, 513) AS points (point_no) WHERE n > 1)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density)
FROM (SELECT column_name, revenue, point_no, x, bandwidth,
             avg(exp(-pow((x - value) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS density
      FROM grid JOIN cells USING (column_name, revenue) GROUP BY column_name, revenue, point_no, x, bandwidth)
