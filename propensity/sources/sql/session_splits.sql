-- The complete sessions with their train, validation or test role.
WITH tested AS (
    SELECT *, row_number() OVER (ORDER BY md5('123:test:' || session_id), session_id)
              > count(*) OVER () * 8 // 10 AS is_test
    FROM @complete_sessions)
SELECT *, CASE WHEN is_test THEN 'test'
               WHEN row_number() OVER (PARTITION BY is_test ORDER BY md5('123:val:' || session_id), session_id)
                    <= count(*) OVER (PARTITION BY is_test) * 3 // 10 THEN 'validation'
               ELSE 'train' END AS split_name
FROM tested
