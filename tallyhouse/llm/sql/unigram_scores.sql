-- needs: document_words
-- The columns of language_model_scores that do not depend on the hidden states. The empty word is the end of a text.
WITH folds AS (
    -- CRC-32 of the id as text: each character is folded in and followed by eight shifts, written as -1.
    SELECT doc_id, xor(4294967295, list_reduce(
        flatten(list_transform(string_split(doc_id::VARCHAR, ''),
                               lambda sign: [ascii(sign)::BIGINT] || repeat([-1], 8))),
        lambda crc, step: if(step < 0, xor(crc >> 1, (crc & 1) * 3988292384), xor(crc, step)),
        4294967295)) % 5 = 1 AS held_out
    FROM documents),
tokens AS (
    SELECT doc_id, held_out, unnest(list_append(lower_words, '')) AS token
    FROM document_words JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS n_distinct FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 0.5) / (train_tokens + 0.5 * (n_distinct + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
