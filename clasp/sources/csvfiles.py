"""Parsing CSV files whose whole content sits in a string column.

Uploads and classification part files arrive as one row per file with the
file's bytes in ``content``.  Spark's CSV reader works on paths, and
``from_csv`` parses a single record, so splitting a file into records is done
per file by a small ``mapInArrow`` helper around Python's C-implemented ``csv``
module.  Files stay where they are (no shuffle) and each file yields its records
as rows, a thousand at a time, so a task's memory does not grow with the records
of its files; everything after parsing is native Spark.

Two dialects are supported:

* uploads: RFC 4180 with a header -- comma separated, ``"`` quoting with
  doubled quotes inside, records ending at LF or CRLF outside quotes, blank
  lines skipped and not numbered, an optional leading U+FEFF dropped;
* part files: headerless ``text,label,jobid`` records where a quoted field uses
  ``\\"`` and ``\\\\`` as escapes, an unquoted empty field is NULL and ``""`` is
  the empty string.
"""

from __future__ import annotations

import csv
import hashlib
import io
import itertools
import re
import sys
from typing import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Executors need not have this package installed: the per-file parsers are
# shipped inside the task closure.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Header name of the text column, compared ignoring ASCII case.
TEXT_HEADER = "text"

# Records that a task hands on at once.
RECORDS_PER_BATCH = 1000

_UPLOAD_FIELDS = [
    T.StructField("record_no", T.LongType()),
    T.StructField("n_fields", T.IntegerType()),
    T.StructField("header_fields", T.IntegerType()),
    T.StructField("text_index", T.IntegerType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
    T.StructField("text", T.StringType()),
]

_PART_FIELDS = [
    T.StructField("line_no", T.LongType()),
    T.StructField("n_fields", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("jobid_field", T.StringType()),
]


def _is_text_header(name: str) -> bool:
    return name.isascii() and name.lower() == TEXT_HEADER


def _records(content: str, data_cr: str, **dialect) -> Iterator[list]:
    """Parse ``content``, reading the carriage returns that ``data_cr`` matches as data.

    The ``csv`` module ends a record at any CR outside quotes.  Such a CR is shown to it as a
    character that the content does not hold, and put back afterwards.
    """
    csv.field_size_limit(sys.maxsize)  # a field may be as long as the file
    if "\r" not in content:
        yield from csv.reader(io.StringIO(content, newline=""), strict=False, **dialect)
        return
    stand_in = next(c for c in map(chr, range(0xE000, 0x110000)) if c not in content)
    shown = re.sub(data_cr, stand_in, content)
    for record in csv.reader(io.StringIO(shown, newline=""), strict=False, **dialect):
        yield [f if f is None else f.replace(stand_in, "\r") for f in record]


def _cut_records(content: str, data_cr: str, **dialect) -> Iterator[tuple[list, str]]:
    """The records of ``content``, each with the characters that it takes up there.

    Carriage returns that ``data_cr`` matches are data.  The ``csv`` module ends a record at any CR
    outside quotes, so such a CR is shown to it as a character that the content does not hold, and put
    back afterwards.
    """
    csv.field_size_limit(sys.maxsize)  # a field may be as long as the file
    stand_in = next(c for c in map(chr, range(0xE000, 0x110000)) if c not in content) if "\r" in content else "\r"
    lines = io.StringIO(re.sub(data_cr, stand_in, content), newline="").readlines()
    reader, begin = csv.reader(lines, strict=False, **dialect), 0
    for record in reader:
        taken, begin = lines[begin : reader.line_num], reader.line_num
        yield [f if f is None else f.replace(stand_in, "\r") for f in record], "".join(taken).replace(stand_in, "\r")


def parse_records(content: str, options: dict) -> Iterator[list]:
    """The records of RFC 4180 text, which end at LF or CRLF; blank lines are none."""
    return filter(None, _records(content, r"\r(?!\n)", **options))


def _upload_records(content: str | None) -> Iterator[tuple]:
    """Records of one upload: (record_no, n_fields, header_fields, text_index, fields, text).

    Record 0 is the header (always emitted, empty for an empty file); data
    records are numbered from 1.  ``text_index`` is the 0-based position of the
    first header field equal to ``text`` ignoring ASCII case, or None.
    """
    content = content or ""
    header: list[str] | None = None
    text_index = None
    for number, record in enumerate(parse_records(content[content.startswith("\ufeff") :], {})):
        if header is None:
            header = record
            text_index = next((i for i, name in enumerate(header) if _is_text_header(name)), None)
            yield 0, len(header), len(header), text_index, header, None
            continue
        text = record[text_index] if text_index is not None and text_index < len(record) else None
        yield number, len(record), len(header), text_index, record, text
    if header is None:
        yield 0, 0, 0, None, [], None


def upload_records_of(content: str | None) -> list[tuple]:
    """All records of one upload."""
    return list(_upload_records(content))


def _part_records(content: str | None) -> Iterator[tuple]:
    """Records of one part file: (line_no, n_fields, text, label, jobid)."""
    # Records end at LF alone.
    reader = _records(content or "", r"\r", escapechar="\\", doublequote=False, quoting=csv.QUOTE_NOTNULL)
    for number, record in enumerate(filter(None, reader), 1):
        yield number, len(record), *(record + [None] * 3)[:3]


def part_records_of(content: str | None) -> list[tuple]:
    """All records of one part file."""
    return list(_part_records(content))


def _explode_files(df: DataFrame, content_col: str, keep: list[str], fields, parse) -> DataFrame:
    schema = T.StructType([df.schema[c] for c in keep] + list(fields))
    types = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.select(keep)
            records = ((i, *r) for i, content in enumerate(batch.column(content_col)) for r in parse(content.as_py()))
            while rows := list(itertools.islice(records, RECORDS_PER_BATCH)):
                at, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [*kept.take(pa.array(at)).columns, *map(pa.array, columns, types)], names=schema.names)

    return df.select(*keep, content_col).mapInArrow(run, schema)


def parse_upload_files(files: DataFrame, keep: list[str] | None = None, content_col: str = "content") -> DataFrame:
    """One row per record of every upload, header included as record 0.

    Columns: ``keep`` (default ``file_id``), record_no, n_fields, header_fields,
    text_index, fields (all fields as parsed) and text (the field under the text
    header; NULL without such a header or for a record too short).
    """
    return _explode_files(files, content_col, keep or ["file_id"], _UPLOAD_FIELDS, _upload_records)


def parse_part_files(parts: DataFrame, keep: list[str] | None = None, content_col: str = "content") -> DataFrame:
    """One row per record of every part file: line_no (1-based), text, label, jobid_field."""
    return _explode_files(parts, content_col, keep or ["part_file_id"], _PART_FIELDS, _part_records)


def _without(content: str, texts: set[bytes], parsed: list[tuple], text_at: int, cut: Iterator[tuple[list, str]]) -> str:
    rows, kept = iter(parsed), []
    for record, taken in cut:
        text = next(rows)[text_at] if record else None  # blank lines are no records
        if text is None or hashlib.sha256(text.encode()).digest() not in texts:
            kept.append(taken)
    return "".join(kept)


def upload_without(content: str, texts: set[bytes]) -> str:
    """One upload without the records whose text has a SHA-256 digest in ``texts``; all else is kept to the byte."""
    mark = content[: content.startswith("\ufeff")]
    return mark + _without(content, texts, upload_records_of(content), 5, _cut_records(content[len(mark) :], r"\r(?!\n)"))


def part_without(content: str, texts: set[bytes]) -> str:
    """The same for one part file."""
    cut = _cut_records(content, r"\r", escapechar="\\", doublequote=False, quoting=csv.QUOTE_NOTNULL)
    return _without(content, texts, part_records_of(content), 2, cut)


def drop_texts(content: Column, digests: Column, without) -> Column:
    """File contents without the records whose text is in ``digests``, by ``upload_without`` or ``part_without``."""

    @F.pandas_udf("string")
    def drop(contents: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([None if c is None else without(c, set(map(bytes, t))) for c, t in zip(contents, texts)], dtype=object)

    return drop(content, digests)


def read_user_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read RFC 4180 CSV files with a header, every column as a string.

    ``multiLine`` keeps quoted CR and LF inside a field, and a doubled quote is
    one quote.  Without ``columns`` the header names are taken from the files.
    Malformed records are kept with their raw line in ``_corrupt_record``.
    Spark's reader turns a CRLF inside a quoted field into LF when the file's
    own records end in CRLF; ``parse_upload_files`` keeps such text exactly.
    """
    reader = spark.read.options(
        header="true", multiLine="true", quote='"', escape='"', mode="PERMISSIVE",
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
        columnNameOfCorruptRecord="_corrupt_record", inferSchema="false",
    )
    if columns is not None:
        schema = ", ".join(f"`{c}` STRING" for c in columns) + ", _corrupt_record STRING"
        reader = reader.schema(schema)
    return reader.csv(path)
