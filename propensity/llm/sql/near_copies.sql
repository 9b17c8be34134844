WITH RECURSIVE worded AS (
  SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
words AS (SELECT row_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
shingles AS (
  SELECT DISTINCT row_no,
    concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, lead(word, 4) OVER w) AS shingle
  FROM words WINDOW w AS (PARTITION BY row_no ORDER BY place) QUALIFY place <= greatest(n_words - 4, 1)),
sizes AS (SELECT row_no, doc_id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (row_no) GROUP BY ALL),
shared AS (SELECT a.row_no AS one, b.row_no AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
  SELECT a.doc_id AS one, b.doc_id AS other
  FROM shared JOIN sizes a ON a.row_no = shared.one JOIN sizes b ON b.row_no = shared.other
  WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)),
reached AS (SELECT one, other FROM links UNION SELECT r.one, l.other FROM reached r JOIN links l ON l.one = r.other),
smallest AS (SELECT one AS doc_id, min(other) AS other FROM reached GROUP BY ALL)
SELECT doc_id, n AS n_shingles, coalesce(other, doc_id) AS component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sizes LEFT JOIN smallest USING (doc_id)
