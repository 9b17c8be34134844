SELECT split_name, count(session_id) AS n_rows,
       (SELECT 10 + count(*) FROM @numbered_levels WHERE level_no > 1 OR column_name = 'month_name')::INT AS n_features,
       count(*) FILTER (revenue) AS n_purchases, avg(revenue::INT) AS prior
FROM (SELECT unnest(['train', 'validation', 'test']) AS split_name) LEFT JOIN @session_splits USING (split_name)
GROUP BY split_name
