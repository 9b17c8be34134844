SELECT session_id, greatest(1, ((place - 1) * 10 + n - 2) // greatest(n - 1, 1))::INT AS fold
FROM (SELECT session_id, count(*) OVER () AS n,
             row_number() OVER (ORDER BY md5('123:shuffle:' || session_id), session_id) AS place
      FROM @complete_sessions)
