WITH steps AS (
    SELECT column_name, column_no, count(*) AS n, sum(revenue::INT) AS p, value AS position, 0 AS code, NULL AS level
    FROM @numeric_cells WHERE is_scorable AND revenue IS NOT NULL GROUP BY column_name, column_no, value
    UNION ALL
    SELECT column_name, column_no, count(*), sum(revenue::INT), sum(revenue::INT) / count(*), code, level
    FROM @level_cells WHERE is_scorable AND revenue IS NOT NULL GROUP BY column_name, column_no, code, level),
prefixes AS (
    SELECT column_name AS feature, column_no,
           if(level IS NULL, (position + lead(position) OVER ascending) / 2, NULL) AS cut,
           list(level) FILTER (level IS NOT NULL) OVER ascending AS left_levels,
           (sum(n) OVER ascending)::BIGINT AS n_left, sum(p) OVER ascending AS p_left,
           sum(n) OVER whole AS n_all, sum(p) OVER whole AS p_all, n_all - n_left AS n_right, p_all - p_left AS p_right
    FROM steps
    WINDOW whole AS (PARTITION BY column_name), ascending AS (PARTITION BY column_name ORDER BY position, code, level)),
tied AS (
    SELECT *, 2 * p_all * (n_all - p_all) / n_all - 2 * p_left * (n_left - p_left) / n_left
              - 2 * p_right * (n_right - p_right) / n_right AS gain
    FROM prefixes WHERE n_left >= 33 AND n_right >= 33
    QUALIFY gain >= max(gain - abs(gain) * 1e-9) OVER (PARTITION BY feature)),
winners AS (
    SELECT *, gain >= max(gain - abs(gain) * 1e-9) OVER () AS is_top FROM tied
    QUALIFY n_left = min(n_left) OVER (PARTITION BY feature))
SELECT feature, cut, left_levels, n_left, gain, column_no = min(column_no) FILTER (is_top) OVER () AS is_best
FROM winners
