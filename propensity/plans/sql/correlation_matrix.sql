WITH columns AS (SELECT * FROM @numeric_predictors UNION ALL SELECT 'weights', 11),
used AS (
    SELECT list_append(numbers, weights) AS x FROM @checked_sessions
    WHERE len(list_filter(list_append(numbers, weights), lambda v: isfinite(v))) = 11)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(x) AS n,
       CASE WHEN min(x[a.column_no]) < max(x[a.column_no]) AND min(x[b.column_no]) < max(x[b.column_no])
            THEN corr(x[a.column_no], x[b.column_no]) END AS correlation
FROM columns AS a, columns AS b, (SELECT x FROM used UNION ALL SELECT NULL)
GROUP BY column_a, column_b
