SELECT * REPLACE (if(mean_decrease >= 1e-6, mean_decrease, 0) AS mean_decrease)
FROM (SELECT column_name AS feature, count(node_no)::INT AS n_splits, count(DISTINCT tree_no)::INT AS n_trees,
             sum(gain) / (SELECT count(DISTINCT tree_no) FROM tree_nodes WHERE model_name = 'voting_forest')
                 AS mean_decrease
      FROM @predictors LEFT JOIN @counted_nodes AS nodes ON nodes.feature = column_name AND model_name = 'voting_forest'
      GROUP BY column_name)
