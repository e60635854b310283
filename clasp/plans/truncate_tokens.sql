-- Tokens model 1 reads from each non-NULL text, and whether the text was cut.
WITH m AS (SELECT max_tokens FROM models WHERE model_id = 1),
t AS (SELECT row_id, regexp_extract_all(lower(text), '[a-z]+') AS toks FROM review_corpus WHERE text IS NOT NULL)
SELECT row_id, len(toks)::BIGINT AS n_tokens, list_slice(toks, 1, m.max_tokens) AS kept, len(toks) > m.max_tokens AS truncated
FROM t, m
