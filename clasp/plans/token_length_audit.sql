-- Per dataset: texts, texts over 512 tokens, tokens cut and the longest token count.
WITH t AS (SELECT dataset, text, len(regexp_extract_all(lower(text), '[a-z]+')) AS n FROM review_corpus)
SELECT dataset,
  count(text)::BIGINT AS texts,
  count(*) FILTER (WHERE text IS NOT NULL AND n > 512)::BIGINT AS over_limit,
  coalesce(sum(greatest(n - 512, 0)) FILTER (WHERE text IS NOT NULL), 0)::BIGINT AS tokens_cut,
  coalesce(max(n) FILTER (WHERE text IS NOT NULL), 0)::BIGINT AS max_tokens_seen
FROM t GROUP BY dataset
