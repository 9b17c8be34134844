SELECT shop_id, column_name, count(value) AS n, avg(value) AS mean,
       if(n > 1 AND min(value) = max(value), 0, stddev_samp(value)) AS sd
FROM @numeric_cells GROUP BY shop_id, column_name
