WITH ranked AS (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank FROM @fold_score_entries
    WINDOW ascending AS (PARTITION BY alpha_tenths, lambda_no ORDER BY score)),
candidates AS (
    SELECT alpha_tenths, lambda_no, count(*) AS n,
           (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2) / (sum(label) * sum(1 - label)) AS auc
    FROM ranked GROUP BY alpha_tenths, lambda_no HAVING min(label) < max(label))
SELECT row_number() OVER (ORDER BY auc DESC, lambda_no DESC, alpha_tenths)::INT AS place, *
FROM candidates QUALIFY place <= 3
