-- Logged out-of-fold scores without copies, one row per penalty.
SELECT * FROM (
    SELECT alpha_tenths, fold, weights, label, unnest(scores) AS score,
           generate_subscripts(scores, 1)::INT AS lambda_no
    FROM (SELECT DISTINCT * FROM fold_scores))
WHERE lambda_no <= 25 AND score BETWEEN 0 AND 1 AND label IN (0, 1)
