-- Texts with single-line <...> tags deleted.
SELECT row_id, regexp_replace(text, '<[^>\n]*>', '', 'g') AS result FROM review_corpus
