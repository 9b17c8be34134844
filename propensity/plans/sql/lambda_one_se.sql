WITH steps AS (
    SELECT alpha_tenths, lambda_no, fold, sum(weights * label) AS positive, sum(weights * (1 - label)) AS negative,
           sum(negative) OVER (PARTITION BY alpha_tenths, lambda_no, fold ORDER BY score) AS negative_through
    FROM @fold_score_entries WHERE isfinite(weights) AND weights > 0 GROUP BY alpha_tenths, lambda_no, fold, score),
folds AS (
    SELECT alpha_tenths, lambda_no, sum(positive + negative) AS size,
           sum(positive * (negative_through - negative / 2)) / (sum(positive) * sum(negative)) AS auc
    FROM steps GROUP BY alpha_tenths, lambda_no, fold HAVING sum(positive) > 0 AND sum(negative) > 0),
means AS (
    SELECT alpha_tenths, lambda_no, count(*)::INT AS n_folds, sum(size * auc) / sum(size) AS mean_auc
    FROM folds GROUP BY alpha_tenths, lambda_no HAVING count(*) > 1),
errors AS (
    SELECT * REPLACE (if(se_auc < 1e-9, 0, se_auc) AS se_auc), max(mean_auc) OVER (PARTITION BY alpha_tenths) AS top
    FROM (SELECT alpha_tenths, lambda_no, n_folds, mean_auc,
                 sqrt(sum(size * pow(auc - mean_auc, 2)) / sum(size) / (n_folds - 1)) AS se_auc
          FROM folds JOIN means USING (alpha_tenths, lambda_no) GROUP BY alpha_tenths, lambda_no, n_folds, mean_auc)),
best AS (
    SELECT alpha_tenths, max(lambda_no) AS best_no, arg_max(mean_auc - se_auc, lambda_no) AS bar
    FROM errors WHERE mean_auc >= top - 1e-9 GROUP BY alpha_tenths)
SELECT alpha_tenths, lambda_no, n_folds, mean_auc, se_auc, lambda_no = best_no AS is_best,
       lambda_no = max(lambda_no) FILTER (mean_auc >= bar - 1e-9) OVER (PARTITION BY alpha_tenths) AS is_chosen
FROM errors JOIN best USING (alpha_tenths)
