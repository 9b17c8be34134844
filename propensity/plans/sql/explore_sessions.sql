WITH numbers AS (
    SELECT column_name, 'numeric' AS kind, count(value) AS n_present, count(DISTINCT value) AS n_distinct,
           avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min_value, quantile_cont(value, 75e-2) AS p75,
           quantile_cont(value, 99e-2) AS p99, max(value) AS max_value
    FROM (SELECT column_name, value FROM @numeric_predictors LEFT JOIN @numeric_cells USING (column_name)
          UNION ALL SELECT 'weights', NULL
          UNION ALL SELECT 'weights', if(isfinite(weights), weights, NULL) FROM web_sessions)
    GROUP BY column_name),
categories AS (
    SELECT column_name, 'categorical' AS kind, sum(n)::BIGINT AS n_present, count(*) FILTER (n > 0) AS n_distinct,
           first(level ORDER BY n DESC, level_no) FILTER (n > 0) AS top_level, max(n) / nullif(sum(n), 0) AS top_share
    FROM (SELECT column_name, level, level_no, n FROM @numbered_levels
          UNION ALL SELECT column_name, NULL, NULL, 0 FROM @predictors WHERE column_no > 10
          UNION ALL SELECT 'revenue', NULL, NULL, 0
          UNION ALL SELECT 'revenue', revenue::INT::TEXT, revenue::INT, count(revenue) FROM web_sessions GROUP BY revenue)
    GROUP BY column_name)
SELECT column_name, kind, (SELECT count(*) FROM web_sessions) - n_present AS n_missing, * EXCLUDE (column_name, kind)
FROM (SELECT * FROM numbers UNION ALL BY NAME SELECT * FROM categories)
