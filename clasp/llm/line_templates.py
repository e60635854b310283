"""Line deduplication with a fixed-depth log-template tree, in DataFrame operations only.

A line's variable fields (numbers, dates, addresses) are masked.  Lines then fall into the
leaves of a tree: token count first, then the leading tokens.  A leaf can hold several
templates: each token that recurs at a place gathers the lines that have it there.  The
tokens that most lines of such a group share at a place make its template, and lines that
agree with it at enough places belong to it.  A template found in many documents recurs: its lines are
dropped from all documents but the first that holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clasp.llm.columns import refuse_clashes
from clasp.session import written_table

#: Tokens with a digit, an address sign or a web address vary from copy to copy.
VARIABLE_FIELD = r"[^\s0-9@:]*+(?::(?!//)[^\s0-9@:]*+)*+(?:[0-9@]|://)\S*+"
WILDCARD = "<*>"
#: One or two such fields and nothing else: a number alone is no copy of another number.
ONLY_FIELDS = rf"^\s*+{VARIABLE_FIELD}(?:\s++{VARIABLE_FIELD})?\s*+$"


def _masked(line: Column) -> Column:
    # Most lines have no such field, and looking is far cheaper than replacing.
    varies = (line.rlike("[0-9@]") | F.contains(line, F.lit("://"))) & ~line.rlike(ONLY_FIELDS)
    return F.trim(F.when(varies, F.regexp_replace(line, VARIABLE_FIELD, WILDCARD)).otherwise(line))


def _tokens(masked: Column) -> Column:
    return F.octet_length(masked) - F.octet_length(F.replace(masked, F.lit(" "), F.lit(""))) + 1


def _leaf(masked: Column, depth: int) -> Column:
    return F.xxhash64(_tokens(masked), F.substring_index(masked, " ", depth))


def _lines(docs: DataFrame, depth: int, least_tokens: int) -> DataFrame:
    """Each document's masked lines; those under ``least_tokens`` are in no leaf."""
    masked = F.transform(F.split("_llm_text", "\n"), _masked)
    line = F.col("_llm_line")
    return (
        docs.select("_llm_id", "_llm_hash", F.explode(masked).alias("_llm_line"))
        .where(line != "")
        .withColumns({"_llm_form": F.xxhash64(line),
                      "_llm_leaf": F.when(_tokens(line) >= least_tokens, _leaf(line, depth))})
    )


def _generalised(docs: DataFrame, lines: DataFrame, depth: int, least_tokens: int, documents: int,
                 similarity: float) -> DataFrame:
    """``_llm_form``, ``_llm_template`` of masked lines and each template of their leaf that they belong to."""
    busy = written_table(
        lines.where("_llm_leaf is not null").groupBy("_llm_leaf", "_llm_form").count().groupBy("_llm_leaf")
        .agg(F.sum("count").alias("n"), F.count("*").alias("forms"))
        .where((F.col("n") >= documents) & (F.col("forms") > 1))
        .select("_llm_leaf", F.col("forms").alias("leaf_forms")), "template-leaves")
    forms = written_table(
        _lines(docs, depth, least_tokens).join(busy, "_llm_leaf")
        .groupBy("_llm_leaf", "leaf_forms", "_llm_form").agg(F.min("_llm_line").alias("_llm_line"), F.count("*").alias("lines")),
        "template-forms")
    tokens = forms.select("_llm_leaf", "leaf_forms", "_llm_form", "lines", F.posexplode(F.split("_llm_line", " ")).alias("place", "token"))
    # Tokens that the same forms hold gather one group, told by the sum of its forms' hashes.  The leading
    # tokens gather the whole leaf, whose template has every token that most of its forms hold.
    held = F.sum(F.xxhash64("_llm_form").cast("decimal(38,0)"))
    gathered = (
        tokens.groupBy("_llm_leaf", "leaf_forms", "place", "token")
        .agg(F.sum("lines").alias("n"), F.count("*").alias("forms"), held.alias("held"))
        .where((F.col("n") >= documents) & (F.col("forms") > 1))
        .where((F.col("forms") == F.col("leaf_forms")) | (2 * F.col("forms") <= F.col("leaf_forms")))
        .select("_llm_leaf", "place", "token", F.xxhash64("_llm_leaf", "held").alias("_llm_template"))
    )
    groups = written_table(
        tokens.join(gathered, ["_llm_leaf", "place", "token"]).select("_llm_form", "_llm_template").distinct(),
        "template-groups")
    tokens = groups.join(forms, "_llm_form").select(
        "_llm_template", "_llm_form", F.posexplode(F.split("_llm_line", " ")).alias("place", "token"))
    # The commonest token of each place; one that fewer than half of the group's forms hold is a variable.
    shared = tokens.groupBy("_llm_template", "place", "token").agg(F.count("*").alias("n"))
    common = shared.groupBy("_llm_template", "place").agg(
        F.max(F.struct("n", "token")).alias("top"), F.sum("n").alias("forms")).select(
        "_llm_template", "place", F.when(2 * F.col("top.n") > F.col("forms"), F.col("top.token")).alias("constant"))
    return (
        tokens.join(common, ["_llm_template", "place"])
        .groupBy("_llm_template", "_llm_form")
        .agg(F.avg(F.coalesce(F.col("token") == F.col("constant"), F.lit(False)).cast("int")).alias("agrees"))
        .where(F.col("agrees") >= similarity)
        .select("_llm_form", "_llm_template")
    )


def drop_recurring_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", documents: int = 10, depth: int = 3,
    least_tokens: int = 3, similarity: float = 0.7,
) -> DataFrame:
    """Drop lines whose template occurs in ``documents`` documents or more, but for its first.

    The text is replaced; ``n_lines`` and ``n_dropped_lines`` are added.  The first document is the
    one with the smallest id (a null id comes last).  Lines under ``least_tokens`` tokens
    recur by themselves only, not as one of a template.
    Rows that repeat both id and text count as one document and get the same result.  A null text
    stays null, with 0 lines; texts that lose no line come back byte for byte.  An input column named
    like an added one is an error.
    """
    refuse_clashes(docs, ["n_lines", "n_dropped_lines"])
    text = F.col(text_col).cast("string")
    keyed = docs.withColumns({"_llm_hash": F.xxhash64(text), "_llm_id": F.col(id_col)})
    source = keyed.select("_llm_id", "_llm_hash", text.alias("_llm_text")).where(text.isNotNull())
    lines = written_table(_lines(source, depth, least_tokens).drop("_llm_line").distinct(), "template-lines")
    general = _generalised(source, lines, depth, least_tokens, documents, similarity)
    first = F.min(F.struct(F.col("_llm_id").isNull().alias("last"), "_llm_id", "_llm_hash")).alias("first")
    # A line recurs by itself, or as one of a template.
    exact = lines.groupBy("_llm_form").agg(F.count("*").alias("n"), first).where(F.col("n") >= documents)
    member = written_table(lines.join(general, "_llm_form"), "template-members")
    recurring = (
        member.select("_llm_id", "_llm_hash", "_llm_template").distinct().groupBy("_llm_template")
        .agg(F.count("*").alias("n"), first).where(F.col("n") >= documents)
    )
    by_template = member.select("_llm_form", "_llm_template").distinct().join(recurring, "_llm_template")
    repeated = exact.select("_llm_form", "first").unionByName(by_template.select("_llm_form", "first"))
    # Written, so that the join below can split the lines of a very common form, or broadcast the forms.
    repeated = written_table(repeated.groupBy("_llm_form").agg(F.min("first").alias("first")), "recurring-forms")
    own = F.struct(F.col("_llm_id").isNull().alias("last"), "_llm_id", "_llm_hash")
    drops = (
        lines.join(repeated, "_llm_form").where(~own.eqNullSafe(F.col("first")))
        .groupBy("_llm_id", "_llm_hash").agg(F.collect_set("_llm_form").alias("_llm_drops"))
        .withColumnsRenamed({"_llm_id": "_llm_key", "_llm_hash": "_llm_key_hash"})
    )
    joined = keyed.join(
        drops, keyed["_llm_id"].eqNullSafe(drops["_llm_key"]) & (keyed["_llm_hash"] == drops["_llm_key_hash"]), "left")
    all_lines = F.split(text, "\n")
    # Named twice below, so that Spark makes the array once a row.
    kept = F.when(
        F.col("_llm_drops").isNotNull(),
        F.filter(all_lines, lambda x: ~F.array_contains("_llm_drops", F.xxhash64(_masked(x)))))
    return (
        joined.withColumn("_llm_kept", kept)
        .withColumns({
            "n_lines": F.coalesce(F.size(all_lines), F.lit(0)),
            "n_dropped_lines": F.when(
                F.col("_llm_kept").isNotNull(), F.size(all_lines) - F.size("_llm_kept")).otherwise(F.lit(0)),
            text_col: F.when(F.col("_llm_kept").isNotNull(), F.array_join("_llm_kept", "\n")).otherwise(text),
        })
        .select(*docs.columns, "n_lines", "n_dropped_lines")
    )
