SELECT *, n / nullif(sum(n) OVER (), 0) AS joint_share,
       sum(n) OVER (PARTITION BY weekend) / nullif(sum(n) OVER (), 0) AS weekend_share,
       sum(n) OVER (PARTITION BY revenue) / nullif(sum(n) OVER (), 0) AS revenue_share,
       n / nullif(sum(n) OVER (PARTITION BY weekend), 0) AS conditional_share
FROM (SELECT weekend, revenue, count(session_id) AS n
      FROM (VALUES (false, false), (false, true), (true, false), (true, true)) AS cells (weekend, revenue)
      LEFT JOIN web_sessions USING (weekend, revenue) GROUP BY weekend, revenue)
