"""Text cleaning as native regular-expression Column expressions.

The cleaner deletes web addresses, then markup tags, then every character that
is neither an ASCII letter nor white space, and finally squeezes white space.
All four steps are ``regexp_replace`` calls, so cleaning runs inside whole-stage
code generation with no Python in the plan.  NULL text stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space, as an explicit code-point class: U+0009-U+000D, U+001C-U+0020,
# U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
# It is spelled out because regex engines disagree on what \s means.
WS = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# The four cleaning patterns, in the order they are applied.
URL_PATTERN = rf"(?:http|www\.)[^{WS}]+"
TAG_PATTERN = r"<[^>\n]*>"
NON_LETTER_PATTERN = rf"[^a-zA-Z{WS}]"
WS_RUN_PATTERN = rf"[{WS}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_urls(c: Column | str) -> Column:
    """Delete ``http`` or ``www.`` and the non-white-space run after it."""
    return F.regexp_replace(_col(c), URL_PATTERN, "")


def strip_tags(c: Column | str) -> Column:
    """Delete each ``<...>`` that stays within one line; leaves no space."""
    return F.regexp_replace(_col(c), TAG_PATTERN, "")


def ascii_letters_only(c: Column | str) -> Column:
    """Delete every character that is neither an ASCII letter nor white space."""
    return F.regexp_replace(_col(c), NON_LETTER_PATTERN, "")


def squeeze_whitespace(c: Column | str) -> Column:
    """Collapse white-space runs to one space and trim both ends."""
    return F.trim(F.regexp_replace(_col(c), WS_RUN_PATTERN, " "))


def clean_text(c: Column | str) -> Column:
    """The full cleaner: URLs, tags, non-letters, then white space."""
    return squeeze_whitespace(ascii_letters_only(strip_tags(strip_urls(_col(c)))))
