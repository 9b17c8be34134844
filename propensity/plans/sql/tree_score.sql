SELECT session_id, node_no AS leaf_no, node_score AS score, (node_score > 0.5)::INT AS prediction
FROM web_sessions LEFT JOIN (SELECT * FROM @tree_visits WHERE model_name = 'single_tree' AND is_leaf) USING (session_id)
