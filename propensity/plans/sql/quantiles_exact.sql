SELECT column_name, unnest([75, 99]) AS pct, n, unnest(quantiles) AS quantile_value
FROM (SELECT column_name, count(value) AS n, quantile_cont(value, [75e-2, 99e-2]) AS quantiles
      FROM @numeric_predictors LEFT JOIN @numeric_cells USING (column_name) GROUP BY column_name)
