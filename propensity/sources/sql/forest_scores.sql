-- The stored forest's votes for every scorable session.
SELECT session_id, count(*) FILTER (node_score > 0.5)::INT AS n_votes, n_votes / count(*) AS score
FROM @tree_visits WHERE model_name = 'voting_forest' AND is_leaf GROUP BY session_id
