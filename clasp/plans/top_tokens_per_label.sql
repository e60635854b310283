-- The 20 most frequent tokens per stored label, ties by token.
WITH t AS (
  SELECT label, unnest(regexp_extract_all(lower(text), '[a-z]+')) AS token
  FROM prediction_history WHERE text IS NOT NULL AND label IS NOT NULL
),
c AS (SELECT label, token, count(*)::BIGINT AS occurrences FROM t GROUP BY ALL),
r AS (SELECT label, row_number() OVER (PARTITION BY label ORDER BY occurrences DESC, token)::INTEGER AS rank, token, occurrences FROM c)
SELECT * FROM r WHERE rank <= 20
