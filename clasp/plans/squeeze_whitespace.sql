-- Texts with white-space runs collapsed to one space, ends trimmed.
SELECT row_id, trim(regexp_replace(text, '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ') AS result FROM review_corpus
