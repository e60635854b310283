"""Word tokens as the linear models read them.

A token is a maximal run of ``a``-``z`` in the lower-cased text.  Tokens are
extracted in the JVM with ``regexp_extract_all``; a model keeps the first
``max_tokens`` of them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = "[a-z]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(c: Column | str) -> Column:
    """All tokens of a text, in order, repeats kept; NULL for NULL text."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(TOKEN_PATTERN), F.lit(0))


def kept_tokens(c: Column | str, max_tokens: int | Column) -> Column:
    """The first ``max_tokens`` tokens: what a model actually reads."""
    limit = max_tokens if isinstance(max_tokens, Column) else F.lit(int(max_tokens))
    return F.slice(tokens(c), 1, limit)


def token_count(c: Column | str) -> Column:
    return F.size(tokens(c))
