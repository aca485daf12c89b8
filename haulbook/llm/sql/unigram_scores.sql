-- The columns of language_model_scores that follow from counts alone.
WITH tokens AS (
    SELECT doc_id,
           -- CRC-32 of the id's digits, bit by bit.
           xor(list_reduce(
               flatten([[ascii(digit)::BIGINT, 0, 0, 0, 0, 0, 0, 0]
                        FOR digit IN string_split(doc_id::VARCHAR, '')]),
               lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384),
               4294967295), 4294967295) % 10 = 0 AS held_out,
           unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                             'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), chr(10))) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), corpus AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1::DOUBLE) / (train_tokens + 0.1::DOUBLE * (kinds + 1))))
           AS base_score
FROM tokens LEFT JOIN counts USING (token), corpus
GROUP BY doc_id, held_out, train_tokens
