"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything is a built-in column expression over one row, so texts stay in the scan's tasks.
Patterns are written so that each position is tried in constant time, also in a text that is
one long word or number.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before and after a span in which telling words count.
NEARBY = 40
#: Score that telling words add.
TELLING_WORDS = 0.3
#: Confirmed spans that one step of the running position copies at most.
COPIED = 256

SPAN = "struct<kind:string,start:bigint,end:bigint,score:double>"


@dataclass(frozen=True)
class Kind:
    """One sort of personal data: its pattern, what confirms a match, its score and its telling words.

    ``sign`` is a string that every match holds; texts without it are not searched.
    """

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    words: str
    sign: str = ""


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    return F.call_function("luhn_check", _digits(match))


def _small_parts(address: Column) -> Column:
    part = "0*+(?:|[1-9][0-9]?|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return address.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _phone_length(match: Column) -> Column:
    return F.length(_digits(match)).between(8, 15)


def _mod_97(account: Column) -> Column:
    """Whether an account number, its country and check digits put last and letters read as 10 to 35, leaves 1."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    rest = F.aggregate(
        F.split(F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4)), ""), F.lit(0),
        lambda r, c: F.when(F.ascii(c) < 58, (r * 10 + F.ascii(c) - 48) % 97).otherwise((r * 100 + F.ascii(c) - 55) % 97))
    return rest == 1


# A run of digits, which single blanks or hyphens may part, starts where no such run is under way.  Patterns
# test their first character before they look back, which makes most places cheap.
_NO_RUN_BEFORE, _RUN_END = r"(?<![0-9][0-9])(?<![0-9][\x20-][0-9])", r"(?![\x20-]?[0-9])"

KINDS = (
    # An address's name starts at the start of a run of its characters, or where the last address ended.
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.9, r"mail|contact|kontakt|correo", "@"),
    Kind("ip", r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _small_parts, 0.6,
         r"\bip\b|address|host|server|login", "."),
    Kind("card", rf"[0-9]{_NO_RUN_BEFORE}(?:[\x20-]?[0-9]){{15,18}}+{_RUN_END}", _luhn, 0.7,
         r"card|visa|credit|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _phone_length, 0.7, r"phone|call|tel|mobil|fax|llama|appele", "+"),
    # Fifteen digits of one issuer's cards.
    Kind("charge_card", rf"3{_NO_RUN_BEFORE}[\x20-]?[47](?:[\x20-]?[0-9]){{13}}+{_RUN_END}", _luhn, 0.5,
         r"card|amex|express|karte|carte|tarjeta"),
    Kind("iban", r"[A-Z](?<![A-Za-z0-9][A-Z])[A-Z][0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         _mod_97, 0.9, r"iban|account|konto|compte|cuenta"),
    # Without a checksum, only telling words raise these over the least score.
    Kind("national_id", r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: F.lit(True), 0.3,
         r"\bssn\b|social security|national id", "-"),
    Kind("local_phone", r"0(?<![0-9+.-]0)(?<![0-9+.-]\x200)[0-9]{1,4}\)?[\x20/-]?[0-9][0-9\x20-]{4,9}[0-9](?![0-9])",
         _phone_length, 0.3, r"phone|\bcall\b|\btel\b|mobile|\bfax\b|telefon|téléphone|teléfono"),
)


def _spans(text: Column, kind: Kind, least: float) -> Column:
    """The spans of one kind, in order.

    Splitting by the pattern gives what lies between matches, so that a match starts after all earlier
    gaps and matches.  The running position is carried along with the spans found so far, which are
    put away in full parts, since every step copies the part it adds to.
    """
    gaps = F.split(text, kind.pattern, -1)
    pieces = F.arrays_zip(
        gaps, F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.slice(gaps, 2, (1 << 31) - 1))
    empty = F.array().cast(f"array<{SPAN}>")
    start = F.struct(F.lit(0).cast("bigint").alias("at"), empty.alias("part"),
                     F.array().cast(f"array<array<{SPAN}>>").alias("full"))

    def step(state: Column, piece: Column) -> Column:
        match, begin = piece["1"], state["at"] + F.length(piece["0"])
        end = begin + F.coalesce(F.length(match), F.lit(0))
        near = F.concat_ws(" \n ", F.substring(piece["0"], -NEARBY, NEARBY), F.substring(piece["2"], 1, NEARBY))
        score = F.lit(kind.score) + F.when(near.rlike(f"(?i){kind.words}"), F.lit(TELLING_WORDS)).otherwise(F.lit(0.0))
        span = F.struct(F.lit(kind.name).alias("kind"), begin.cast("bigint").alias("start"),
                        end.cast("bigint").alias("end"), F.least(score, F.lit(1.0)).alias("score"))
        sound = F.coalesce(match.isNotNull() & kind.confirm(match) & (score >= least), F.lit(False))
        is_full = F.size(state["part"]) >= COPIED
        return F.struct(
            end.cast("bigint").alias("at"),
            F.when(~sound, state["part"]).when(is_full, F.array(span)).otherwise(F.concat(state["part"], F.array(span))),
            F.when(sound & is_full, F.concat(state["full"], F.array(state["part"]))).otherwise(state["full"]))

    found = F.aggregate(pieces, start, step, lambda s: F.flatten(F.concat(s["full"], F.array(s["part"]))))
    return F.when(F.contains(text, F.lit(kind.sign)) & text.rlike(kind.pattern), found).otherwise(empty)


def find_personal_data(docs: DataFrame, text_col: str = "text", kinds: tuple[Kind, ...] = KINDS,
                       least: float = 0.5) -> DataFrame:
    """Replace the text by ``personal_data``: the ``kind``, ``start``, ``end`` and ``score`` of each span.

    Places count code points, from 0, and ``end`` is the place after the span.  Spans come by kind, in the
    order of ``kinds``, then by place; those of one kind never overlap.  A match that its checksum
    doesn't confirm is dropped, and so are spans that score under ``least``.  A null text has none.  An
    input column called ``personal_data`` gives way to the new one.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = F.concat(*[_spans(text, kind, least) for kind in kinds])
    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in (text_col.lower(), "personal_data")]
    return docs.select(*rest, found.alias("personal_data"))
