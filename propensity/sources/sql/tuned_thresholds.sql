-- Each logged model's threshold with the best validation F2, the largest on ties.
SELECT model_name, point_no, threshold, f2, count(*) OVER (PARTITION BY model_name, f2)::INT AS n_tied
FROM @threshold_counts WHERE split_name = 'validation'
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f2 DESC, point_no DESC) = 1
