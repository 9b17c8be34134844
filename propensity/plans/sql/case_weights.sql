SELECT weighting, revenue, count(*) AS n, sum(weight) AS total_weight, min(weight) AS min_weight,
       sum(weight) / nullif(sum(sum(weight)) OVER (PARTITION BY weighting), 0) AS weight_share
FROM (SELECT 'unit' AS weighting, revenue, 1e0 AS weight FROM web_sessions
      UNION ALL SELECT 'stored', revenue, weights FROM web_sessions WHERE isfinite(weights) AND weights >= 0)
WHERE revenue IS NOT NULL GROUP BY weighting, revenue
