SELECT session_id, shop_id, weights, product_related,
       if(isfinite(product_related_duration), product_related_duration, NULL) AS product_related_duration,
       if(isfinite(exit_rates), exit_rates, NULL) AS exit_rates, revenue,
       weights = min(weights) OVER () AS is_lightest
FROM web_sessions WHERE isfinite(weights) AND weights < 1e-1
