SELECT *, importance / nullif(sum(importance) OVER (), 0) AS importance_share
FROM (SELECT column_name AS feature, count(node_no)::INT AS n_splits, if(sum(gain) >= 1e-6, sum(gain), 0) AS importance
      FROM @predictors LEFT JOIN @counted_nodes AS nodes ON nodes.feature = column_name AND model_name = 'single_tree'
      GROUP BY column_name)
