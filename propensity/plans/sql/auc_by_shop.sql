SELECT model_name, shop_id, sum(label)::BIGINT AS n_positive, sum(1 - label)::BIGINT AS n_negative,
       (sum(label * mid_rank) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM (SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
      FROM @usable_scores WHERE split_name = 'test'
      WINDOW ascending AS (PARTITION BY model_name, shop_id ORDER BY score))
GROUP BY model_name, shop_id
