WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingled AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingles
    FROM worded WHERE len(words) > 0),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled),
links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM held a JOIN held b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON other = a),
components AS (SELECT doc_id, min(other) AS component_id FROM reach GROUP BY doc_id)
SELECT doc_id, coalesce(len(shingles), 0) AS n_shingles, component_id,
    count(*) OVER (PARTITION BY component_id) AS component_size
FROM components LEFT JOIN shingled USING (doc_id)
