SELECT column_name, flag, cut, avg(value) AS mean, avg((value > cut)::INT) AS share_above,
       avg(revenue::INT) FILTER (value > cut) AS purchase_rate_above,
       avg(revenue::INT) FILTER (value <= cut) AS purchase_rate_below,
       count(*) AS n, quantile_cont(value, 75e-2) AS p75
FROM (VALUES ('page_values_high', 'page_values', 12), ('product_related_high', 'product_related', 38))
     AS flags (flag, column_name, cut)
JOIN @numeric_cells USING (column_name)
WHERE value IS NOT NULL GROUP BY column_name, flag, cut
