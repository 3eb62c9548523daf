WITH RECURSIVE worded AS MATERIALIZED (
  SELECT row_number() OVER () AS row_no, doc_id,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                      'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), shingles AS MATERIALIZED (
  SELECT DISTINCT row_no, shingle FROM (
    SELECT row_no, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
                             lead(word, 3) OVER text, lead(word, 4) OVER text) AS shingle
    FROM (SELECT row_no, len(words) AS n_words, unnest(words) AS word,
                 generate_subscripts(words, 1) AS position FROM worded)
    WINDOW text AS (PARTITION BY row_no ORDER BY position)
    QUALIFY position <= greatest(n_words - 4, 1))
), sizes AS MATERIALIZED (
  SELECT row_no, doc_id, count(shingle) AS n_shingles
  FROM worded LEFT JOIN shingles USING (row_no) GROUP BY ALL
), links AS MATERIALIZED (
  SELECT one, other
  FROM (SELECT a.row_no AS one, b.row_no AS other, count(*) AS common
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.row_no <> b.row_no GROUP BY ALL)
  JOIN sizes x ON x.row_no = one JOIN sizes y ON y.row_no = other
  WHERE 100 * common >= 80 * (x.n_shingles + y.n_shingles - common)
), reached(row_no, reached_id) AS (
  SELECT row_no, doc_id FROM sizes
  UNION
  SELECT other, reached_id FROM reached JOIN links ON one = row_no
)
SELECT doc_id, n_shingles,
       (SELECT min(reached_id) FROM reached WHERE reached.row_no = sizes.row_no) AS component_id,
       (SELECT count(*) FROM links WHERE one = sizes.row_no) AS n_links
FROM sizes
