-- Texts with URLs, tags and non-letters deleted and white space squeezed.
SELECT row_id, text, trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(text, '(?:http|www\.)[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'), '<[^>\n]*>', '', 'g'), '[^a-zA-Z\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g'), '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ') AS cleaned_text FROM review_corpus
