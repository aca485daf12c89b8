WITH RECURSIVE split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                             'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS length, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word) OVER onwards, lead(word, 2) OVER onwards) AS shingle
    FROM placed
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(length - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY ALL
), links AS (
    SELECT pair.doc_id, pair.other
    FROM (SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle)
          WHERE a.doc_id <> b.doc_id
          GROUP BY ALL) pair
    JOIN sizes a ON a.doc_id = pair.doc_id
    JOIN sizes b ON b.doc_id = pair.other
    WHERE 100 * shared >= 90 * (a.size + b.size - shared)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.other
)
SELECT doc_id,
       size AS n_shingles,
       (SELECT min(other) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_size,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
