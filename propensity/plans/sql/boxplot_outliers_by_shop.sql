WITH cells AS (
    SELECT session_id, shop_id, product_related_duration AS value FROM web_sessions
    WHERE isfinite(product_related_duration)),
hinges AS (
    SELECT shop_id, len(v) AS n, (n + 3) // 2 AS depth,
           (v[depth // 2] + v[(depth + 1) // 2]) / 2 AS lower_hinge,
           (v[(n + 1) // 2] + v[n // 2 + 1]) / 2 AS median,
           (v[-(depth // 2)] + v[-((depth + 1) // 2)]) / 2 AS upper_hinge,
           lower_hinge - 1.5 * (upper_hinge - lower_hinge) AS lower_fence,
           upper_hinge + 1.5 * (upper_hinge - lower_hinge) AS upper_fence
    FROM (SELECT shop_id, list(value ORDER BY value) AS v FROM cells GROUP BY ALL))
SELECT session_id, shop_id, value AS product_related_duration, lower_hinge, upper_hinge,
       if(value < lower_fence, 'low', 'high') AS side
FROM cells JOIN hinges USING (shop_id) WHERE value < lower_fence OR value > upper_fence
