-- Every node of every stored tree that a scorable session passes through or ends in.
WITH RECURSIVE
sessions AS MATERIALIZED (SELECT session_id, numbers, levels FROM @checked_sessions WHERE is_scorable),
tests AS MATERIALIZED (SELECT * FROM tree_nodes JOIN @predictors ON column_name = feature),
visits AS (
    SELECT session_id, model_name, tree_no, node_no FROM sessions, tree_nodes WHERE node_no = 1
    UNION ALL
    SELECT session_id, model_name, tree_no,
           2 * node_no + if(if(column_no <= 10, numbers[column_no] < cut,
                               list_contains(left_levels, levels[column_no - 10])), 0, 1)
    FROM visits JOIN tests USING (model_name, tree_no, node_no) JOIN sessions USING (session_id))
SELECT session_id, model_name, tree_no, node_no, feature IS NULL AS is_leaf, node_score
FROM visits JOIN tree_nodes USING (model_name, tree_no, node_no)
