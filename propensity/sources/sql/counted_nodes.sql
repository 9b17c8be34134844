-- Every stored node with the complete sessions that reach it, and the Gini gain of its split.
WITH counts AS (
    SELECT model_name, tree_no, node_no, count(revenue) AS sessions, sum(revenue::INT) AS purchases
    FROM @tree_visits JOIN web_sessions USING (session_id) GROUP BY ALL),
nodes AS MATERIALIZED (
    SELECT model_name, tree_no, node_no, feature, coalesce(sessions, 0) AS n,
           coalesce(purchases, 0)::BIGINT AS n_purchases,
           if(n > 0, 2 * n_purchases * (n - n_purchases) / n, 0) AS impurity
    FROM tree_nodes LEFT JOIN counts USING (model_name, tree_no, node_no))
SELECT nodes.*, if(feature IS NULL, NULL, impurity - below) AS gain
FROM nodes LEFT JOIN (SELECT model_name, tree_no, node_no // 2 AS node_no, sum(impurity) AS below
                      FROM nodes GROUP BY ALL) USING (model_name, tree_no, node_no)
