"""Parsing one CSV file of any size in many tasks.

A line end starts a new record only outside quotes, and whether a place is inside quotes depends on
all quotes before it.  So the file is cut into segments, quotes are counted per segment, and running
sums of these counts tell each segment how it begins.  Segments are then parsed side by side.  The
record that crosses a border is put together from its pieces, however many segments it spans.

Quotes must follow RFC 4180: a field that holds one is quoted, and the quote is doubled.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clasp.session import written_table
from clasp.sources.csvfiles import parse_records

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEGMENT_CHARS = 1 << 22
#: A segment's place: its file, its block in the file, and its number in the block.
PLACE = ["file", "block", "n"]
_SEGMENTS = "file string, block bigint, n bigint, text string"


def file_segments(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the files at ``path``, which many tasks read, packed into segments."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            files, blocks = batch.column("file"), batch.column("block").to_numpy()
            while batch.num_rows:  # a task may read blocks of several files, one after another
                same = 1
                if batch.num_rows > 1:
                    file = files.dictionary_encode().indices.to_numpy()
                    other = np.flatnonzero((blocks != blocks[0]) | (file != file[0]))
                    same = other[0] if len(other) else batch.num_rows
                text = "\n".join(batch.column("value").slice(0, same).to_pylist()) + "\n"
                yield pa.RecordBatch.from_pydict(
                    {"file": [files[0].as_py()], "block": [int(blocks[0])], "n": [number], "text": [text]})
                batch, files, blocks, number = batch.slice(same), files.slice(same), blocks[same:], number + 1

    return lines.mapInArrow(pack, _SEGMENTS)


def content_segments(files: DataFrame, name_col: str, content_col: str, chars: int = SEGMENT_CHARS) -> DataFrame:
    """Files whose content is a cell, cut every ``chars`` characters; a null content has no segment."""
    cells = files.where(F.col(content_col).isNotNull()).select(
        F.col(name_col).cast("string").alias("file"), F.col(content_col).alias("content"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(*batch.columns):
                content = content.as_py()
                for n, at in enumerate(range(0, max(len(content), 1), chars)):
                    yield pa.RecordBatch.from_pydict(
                        {"file": [file.as_py()], "block": [0], "n": [n], "text": [content[at : at + chars]]})

    return cells.mapInArrow(cut, _SEGMENTS)


def _with_sum_before(segments: DataFrame, value: str, out: str) -> DataFrame:
    """Add the sum of ``value`` over all earlier segments of the file: first over blocks, then within one."""
    file = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    block = Window.partitionBy("file", "block").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    blocks = segments.groupBy("file", "block").agg(F.sum(value).alias("_sum"))
    blocks = blocks.select("file", "block", F.coalesce(F.sum("_sum").over(file), F.lit(0)).alias("_before"))
    within = F.coalesce(F.sum(value).over(block), F.lit(0))
    return segments.withColumn(out, within).join(blocks, ["file", "block"]).withColumn(
        out, F.col(out) + F.col("_before")).drop("_before")


def _parse_segments(options: dict):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A segment's whole records, numbered from 0, and what comes before and after them as ``piece``."""
        for batch in batches:
            for row in zip(*batch.columns):  # one segment in memory at a time
                file, block, n, text, quotes = (value.as_py() for value in row)
                data = text.encode()
                shown = np.frombuffer(data, np.uint8)
                outside = (quotes + np.cumsum(shown == ord('"'))) % 2 == 0
                ends = np.flatnonzero(outside & (shown == ord("\n"))) + 1
                records, pieces = [], [(0, -1, data)]
                if len(ends):
                    records = list(parse_records(data[ends[0] : ends[-1]].decode(), options))
                    pieces = [(0, -1, data[: ends[0]]), (1, len(records), data[ends[-1] :])]
                size = len(records) + len(pieces)
                yield pa.RecordBatch.from_arrays([
                    pa.array([file] * size, pa.string()), pa.array([block] * size, pa.int64()),
                    pa.array([n] * size, pa.int64()),
                    pa.array([*range(len(records)), *(at for _, at, _ in pieces)], pa.int64()),
                    pa.array([*records, *([None] * len(pieces))], pa.list_(pa.string())),
                    pa.array([*([None] * len(records)), *(after for after, _, _ in pieces)], pa.int64()),
                    pa.array([*([None] * len(records)), *(piece.decode() for _, _, piece in pieces)], pa.string()),
                ], names=[*PLACE, "at", "fields", "after", "piece"])

    return parse


def parse_segments(segments: DataFrame, empty_is_null: bool = False) -> DataFrame:
    """``file``, ``record_no`` (0 for the header) and ``fields`` of every record.

    Records end at LF or CRLF outside quotes.  Blank lines are no records, and a U+FEFF that begins a file
    is dropped.  With ``empty_is_null`` an empty field is null unless it is quoted.
    """
    options = {"quoting": csv.QUOTE_NOTNULL} if empty_is_null else {}
    quotes = F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))
    segments = written_table(segments.withColumn("quotes", quotes), "csv-segments")
    # The tables with one row for each segment are written, so that their size is known when they are joined
    # with the texts: these are then shuffled only if such a table is too large to broadcast.
    counted = written_table(
        _with_sum_before(segments.select(*PLACE, "quotes"), "quotes", "quotes_before").drop("quotes"), "csv-quote-sums")
    parsed = written_table(
        segments.join(counted, PLACE).select(*PLACE, "text", "quotes_before").mapInArrow(
            _parse_segments(options), f"file string, block bigint, n bigint, at bigint, fields array<string>, "
                                      "after bigint, piece string"), "csv-records")
    # A record that crosses borders begins after the whole records of one segment, goes on through segments
    # without a record's end, and ends before the whole records of another.
    pieces = written_table(parsed.where("piece is not null").drop("fields"), "csv-pieces")
    closing = pieces.groupBy(*PLACE).agg(F.max("after").alias("closes"))
    joined = pieces.join(_with_sum_before(closing, "closes", "closed").drop("closes"), PLACE).withColumn(
        "crossing", F.col("closed") + F.col("after"))
    crossing = joined.groupBy("file", "crossing").agg(
        F.sort_array(F.collect_list(F.struct("block", "n", "at", "piece"))).alias("p")).select(
        "file", F.col("p")[0]["block"].alias("block"), F.col("p")[0]["n"].alias("n"), F.col("p")[0]["at"].alias("at"),
        F.array_join("p.piece", "").alias("text"), (F.col("crossing") == 0).alias("first"))

    @F.udf("array<string>")
    def parse_one(text: str) -> list | None:
        return next(parse_records(text, options), None)

    mark = F.when(F.col("first"), F.regexp_replace("text", "^﻿", "")).otherwise(F.col("text"))
    borders = crossing.select(*PLACE, "at", parse_one(mark).alias("fields")).where("fields is not null")
    # Few rows: one for each segment.
    borders = written_table(borders, "csv-border-records")
    # The piece after a segment's whole records tells how many these are.  The first record of a file stands
    # before the whole records of its first segment, at -1.
    whole = pieces.where("after = 1").select(*PLACE, F.col("at").alias("records"), F.lit(0).alias("least"))
    sizes = whole.union(borders.select(*PLACE, F.lit(1), F.least("at", F.lit(0)))).groupBy(*PLACE).agg(
        F.sum("records").alias("records"), F.min("least").alias("least"))
    numbers = _with_sum_before(sizes, "records", "before").withColumn("before", F.col("before") - F.col("least"))
    numbers = written_table(numbers.select(*PLACE, "before"), "csv-record-sums")
    records = parsed.where("piece is null").select(*PLACE, "at", "fields").union(borders)
    return records.join(numbers, PLACE).select(
        "file", (F.col("before") + F.col("at")).alias("record_no"), "fields")
