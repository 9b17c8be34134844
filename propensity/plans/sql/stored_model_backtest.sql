WITH scores AS (
    SELECT model_name, session_id, score FROM @linear_scores WHERE status = 'scored'
    UNION ALL SELECT model_name, session_id, node_score FROM @tree_visits WHERE model_name = 'single_tree' AND is_leaf
    UNION ALL SELECT 'voting_forest', session_id, score FROM @forest_scores),
ranked AS (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank, (score > 0.5)::INT AS prediction
    FROM (SELECT model_name, month_name, round(score, 9) AS score, revenue::INT AS label
          FROM scores JOIN web_sessions USING (session_id) WHERE revenue IS NOT NULL)
    WINDOW ascending AS (PARTITION BY model_name, month_name ORDER BY score))
SELECT model_name, month_name, count(*) AS n, sum(label)::BIGINT AS n_purchases, avg(score) AS mean_score,
       (sum(label * mid_rank) - n_purchases * (n_purchases + 1) / 2) / nullif(n_purchases * (n - n_purchases), 0) AS auc,
       avg((prediction <> label)::INT) AS error_rate,
       5 * sum(prediction * label) / greatest(4 * sum(label) + sum(prediction), 1) AS f2
FROM ranked GROUP BY model_name, month_name
