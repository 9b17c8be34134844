SELECT shop_id, weights AS min_weight, session_id, revenue,
       count(*) OVER (PARTITION BY shop_id, weights) AS n_tied, count(*) OVER (PARTITION BY shop_id) AS n_sessions
FROM web_sessions WHERE isfinite(weights)
QUALIFY row_number() OVER (PARTITION BY shop_id ORDER BY weights, session_id) = 1
