"""Line-first cleaning: drop lines that fail a rule, then documents that lose too much.

Everything is a built-in column expression, so rules run inside the scan's tasks without
a shuffle, whole texts at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clasp.llm.columns import refuse_clashes

#: White space between words; no other character separates them.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
BOILERPLATE_CHARS = 200

#: Rules for one line, as patterns that a failing line matches.
LINE_RULES = {
    # Running text has a sentence end somewhere in the line.
    "punctuation": r"^[^.!?…。！？।॥؟۔]*$",
    # Menus and breadcrumbs: three or more short items between bars, arrows or dots.
    "navigation": r"(?:[|»›·•>][^|»›·•>]{0,40}){3}",
    # Symbols glued to word after word.  Emphasis has them on both sides of a word, so that it passes.
    "symbols": r"(?:(?:^|\s)[^\s#*$%&<>|]++[#*$%&<>|]{2,}+[.,;]?(?=\s|$)){2}",
    # Shouting: five words in a row without a lower-case letter.
    "capitals": r"(?:^|\s)(?:[^\p{Ll}\s]*\p{Lu}[^\p{Ll}\s]*\s+){4}[^\p{Ll}\s]*\p{Lu}[^\p{Ll}\s]*(?:\s|$)",
    # The same word six times running.
    "repetition": r"(?:^|\s)(\S+)(?:\s+\1){5}(?:\s|$)",
    # Only in lines under BOILERPLATE_CHARS: an article may well write about cookies.
    "boilerplate": r"(?i)all rights reserved|cookie polic|privacy polic|terms of (?:use|service)|javascript"
    r"|lorem ipsum|click here|subscribe to|sign up for|log ?in to|powered by",
}


def _word_chars(text: Column) -> Column:
    """Characters of the text, white space aside."""
    for space in SPACES:
        text = F.replace(text, F.lit(space), F.lit(""))
    return F.length(text)


def _has_word(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def _repeated_window_words(words: Column, windows: Column, places: Column) -> Column:
    """Words that lie in a three-word window found twice or more.

    ``places`` holds (window hash, position) in order, so copies of a window are neighbours.
    """
    repeated = F.transform(
        places,
        lambda x, k: F.when(
            (F.get(places, k - 1)["h"] == x["h"]) | (F.get(places, k + 1)["h"] == x["h"]), x["p"]
        ),
    )
    starts = F.sort_array(F.array_compact(repeated))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("int").alias("end")),
        lambda a, p: F.struct(
            (a["n"] + p + 3 - F.greatest(a["end"], p)).cast("bigint").alias("n"), (p + 3).cast("int").alias("end")
        ),
        lambda a: a["n"],
    )
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered).otherwise(F.lit(0)).cast("bigint")


def measure_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    A null text counts as the empty one, whose measures are all 0.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.filter(F.split(text, SPACE_RUN), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), _has_word)
    w, h, p = (F.col(f"_llm_{x}") for x in "whp")
    # w, h and p are columns of their own so that they are made once a row, not once an element.
    window = F.transform(
        F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)),
    )
    repeats = F.size(F.array_distinct(h)) < F.size(h)
    placed = F.when(repeats, F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("p")))))
    return (
        docs.withColumns({"_llm_w": words, "_llm_lines": lines})
        .withColumn("_llm_h", window)
        .withColumn("_llm_p", placed)
        .withColumns({
            "n_words": F.size(w).cast("bigint"),
            "word_chars": _word_chars(text).cast("bigint"),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("bigint"),
            "n_dup_lines": (F.size("_llm_lines") - F.size(F.array_distinct("_llm_lines"))).cast("bigint"),
            "n_repeat_words": _repeated_window_words(w, h, p),
        })
        .drop("_llm_w", "_llm_lines", "_llm_h", "_llm_p")
    )


def clean_lines(docs: DataFrame, text_col: str = "text", rules: dict[str, str] = LINE_RULES) -> DataFrame:
    """Add ``clean_text``, the lines that pass every rule, and ``lost_share``.

    ``lost_share`` is the share of the text's characters, white space aside, in failing lines:
    0 for a text without words, and for a null text, whose ``clean_text`` is empty.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    fails = "|".join(f"(?:{rule})" for name, rule in rules.items() if name not in ("repetition", "boilerplate"))

    def passes(line: Column) -> Column:
        ok = ~line.rlike(fails) if fails else F.lit(True)
        if "repetition" in rules:
            ok = ok & ~line.rlike(rules["repetition"])
        if "boilerplate" in rules:
            ok = ok & ((F.length(line) >= BOILERPLATE_CHARS) | ~line.rlike(rules["boilerplate"]))
        return ok | ~_has_word(line)

    clean = F.array_join(F.filter(F.split(text, "\n"), passes), "\n")
    size, left = _word_chars(text), _word_chars(F.col("clean_text"))
    return docs.withColumn("clean_text", clean).withColumn(
        "lost_share", F.when(size > 0, 1 - left / size).otherwise(F.lit(0.0)))


def judge_texts(docs: DataFrame, text_col: str = "text", most_lost: float = 0.5) -> DataFrame:
    """Measure and clean texts, then mark the documents to keep.

    Adds the measures, ``clean_text``, ``lost_share``, ``base_failed`` (under 50 words, or over half
    of them in repeated windows) and ``kept``: neither ``base_failed`` nor over ``most_lost`` lost.
    An input column named like an added one is an error.
    """
    refuse_clashes(docs, ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text", "lost_share",
                          "base_failed", "kept"])
    judged = clean_lines(measure_texts(docs, text_col), text_col)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("lost_share") <= most_lost))
