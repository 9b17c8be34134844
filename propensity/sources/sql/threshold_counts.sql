-- The confusion counts of each logged model on validation and test at each threshold of its grid.
WITH grids AS (
    SELECT DISTINCT model_name, model_name IN ('tree', 'forest') AS is_tree, if(is_tree, 100, 200) AS points,
           if(is_tree, 1e-2, 5e-2) AS low, if(is_tree, 8e-1, 5e-1) AS high
    FROM model_scores),
thresholds AS (
    SELECT model_name, point_no::INT AS point_no,
           if(point_no = points, high, low + (point_no - 1) * ((high - low) / (points - 1))) AS threshold
    FROM (SELECT *, unnest(range(1, points + 1)) AS point_no FROM grids))
SELECT model_name, split_name, point_no, threshold,
       count(*) FILTER (score >= threshold AND label = 1) AS tp,
       count(*) FILTER (score >= threshold AND label = 0) AS fp,
       count(*) FILTER (score < threshold AND label = 1) AS fn,
       count(*) FILTER (score < threshold AND label = 0) AS tn,
       if(tp > 0, 5 * tp / (5 * tp + 4 * fn + fp), 0) AS f2
FROM @usable_scores JOIN thresholds USING (model_name)
WHERE split_name IN ('validation', 'test')
GROUP BY model_name, split_name, point_no, threshold
