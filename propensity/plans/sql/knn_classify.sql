WITH scorable AS MATERIALIZED (
    SELECT session_id, revenue::INT AS label,
           numbers || list_transform(indicators, lambda i: (levels[i.column_no - 10] = i.level)::INT::DOUBLE) AS x
    FROM @checked_sessions,
         (SELECT list({'column_no': column_no, 'level': level} ORDER BY column_no, level_no) AS indicators
          FROM @numbered_levels WHERE level_no > 1 OR column_name = 'month_name')
    WHERE is_scorable),
pairs AS (
    SELECT asking.session_id, voter.label, list_distance(asking.x, voter.x) AS distance
    FROM scorable asking, scorable voter WHERE asking.label IS NULL AND voter.label IS NOT NULL),
radii AS (SELECT session_id, list_max(min(distance, 10)) AS kth_distance FROM pairs GROUP BY session_id)
SELECT session_id, kth_distance, count(*) AS n_voters, sum(label)::BIGINT AS n_purchases,
       (2 * n_purchases > n_voters)::INT AS prediction
FROM pairs JOIN radii USING (session_id) WHERE distance <= kth_distance * sqrt(1 + 1e-9)
GROUP BY session_id, kth_distance
