SELECT ended_at::DATE AS end_date, count(*) AS n_sessions, count(*) FILTER (NOT is_scorable) AS n_unscorable,
       count(revenue) AS n_labelled, count(*) FILTER (revenue) AS n_purchases, avg(revenue::INT) AS purchase_share,
       avg(page_values) FILTER (isfinite(page_values)) AS mean_page_values,
       stddev_samp(page_values) FILTER (isfinite(page_values)) AS sd_page_values
FROM @checked_sessions WHERE ended_at IS NOT NULL GROUP BY end_date
