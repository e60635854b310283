"""CSV parsing of file contents, checked against a character-level parser."""

from __future__ import annotations

import tracemalloc

import pytest
from pyspark.sql import functions as F

from clasp.operators import uploads as U
from clasp.sources import csvfiles
from clasp.sources.csvfiles import parse_part_files, parse_upload_files, part_records_of, upload_records_of
from clasp.sources.tables import read_table


def brute_rfc4180(content: str) -> list[list[str]]:
    """Records of an RFC 4180 text, one character at a time; blank lines skipped."""
    if content.startswith("﻿"):
        content = content[1:]
    records, record, field = [], [], []
    i, n = 0, len(content)
    quoted = in_quotes = False
    while i < n:
        ch = content[i]
        if in_quotes:
            if ch == '"':
                if i + 1 < n and content[i + 1] == '"':
                    field.append('"')
                    i += 1
                else:
                    in_quotes = False
            else:
                field.append(ch)
        elif ch == '"' and not field and not quoted:
            in_quotes = quoted = True
        elif ch == ",":
            record.append("".join(field))
            field, quoted = [], False
        elif ch == "\n" or (ch == "\r" and i + 1 < n and content[i + 1] == "\n"):
            if ch == "\r":
                i += 1
            record.append("".join(field))
            if record != [""] or quoted:
                records.append(record)
            record, field, quoted = [], [], False
        else:
            field.append(ch)
        i += 1
    if field or record or quoted:
        record.append("".join(field))
        if record != [""] or quoted:
            records.append(record)
    return records


def brute_parts(content: str) -> list[list]:
    """Records of a part file: backslash escapes in quotes, unquoted empty is None."""
    records, record, field = [], [], []
    quoted = in_quotes = False
    i, n = 0, len(content)
    while i < n:
        ch = content[i]
        if in_quotes:
            if ch == "\\" and i + 1 < n:
                field.append(content[i + 1])
                i += 1
            elif ch == '"':
                in_quotes = False
            else:
                field.append(ch)
        elif ch == '"' and not field and not quoted:
            in_quotes = quoted = True
        elif ch == ",":
            record.append("".join(field) if (field or quoted) else None)
            field, quoted = [], False
        elif ch == "\n":
            record.append("".join(field) if (field or quoted) else None)
            records.append(record)
            record, field, quoted = [], [], False
        else:
            field.append(ch)
        i += 1
    if field or record or quoted:
        record.append("".join(field) if (field or quoted) else None)
        records.append(record)
    return records


def expected_uploads(files):
    out = {}
    for f in files:
        recs = brute_rfc4180(f["content"])
        if not recs:
            continue
        header = recs[0]
        idx = next((i for i, h in enumerate(header) if h.isascii() and h.lower() == "text"), None)
        for no, rec in enumerate(recs[1:], start=1):
            text = rec[idx] if idx is not None and idx < len(rec) else None
            out[(f["file_id"], no)] = (len(rec), len(header), text)
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_uploads_match_character_parser(spark, small_dir, odd_dir, which):
    base = small_dir if which == "small" else odd_dir
    files = read_table(spark, base, "upload_files")
    parsed = U.data_records(parse_upload_files(files))
    got = {(r["file_id"], r["record_no"]): (r["n_fields"], r["header_fields"], r["text"]) for r in parsed.collect()}
    assert got == expected_uploads(files.collect())


@pytest.mark.parametrize("which", ["small", "odd"])
def test_parts_match_character_parser(spark, small_dir, odd_dir, which):
    base = small_dir if which == "small" else odd_dir
    parts = read_table(spark, base, "result_parts")
    got = {
        (r["part_file_id"], r["line_no"]): (r["text"], r["label"], r["jobid_field"])
        for r in parse_part_files(parts).collect()
    }
    expected = {}
    for p in parts.collect():
        for no, rec in enumerate(brute_parts(p["content"]), start=1):
            rec = rec + [None] * (3 - len(rec))
            expected[(p["part_file_id"], no)] = tuple(rec[:3])
    assert got == expected


def test_upload_edge_file(spark):
    # A made-up upload: a quoted field with a comma, a stray extra field, a blank line.
    content = 'text\nok\na,b\n"q, r"\n\nlast\n'
    files = spark.createDataFrame([(1, "streamlit-data/x_test.csv", content)], "file_id BIGINT, path STRING, content STRING")
    checked = U.validate(U.data_records(parse_upload_files(files))).orderBy("record_no").collect()
    assert [(r["record_no"], r["text"], r["ok"], r["reason"]) for r in checked] == [
        (1, "ok", True, None),
        (2, "a", False, "field_count"),
        (3, "q, r", True, None),
        (4, "last", True, None),
    ]


def test_missing_tokens_whole_field_only(spark):
    values = ["NA", "null", "None", "", "none", "NA today", " NA", "n/a", "#N/A N/A"]
    # Made-up single-column upload with missing-value tokens and near misses.
    lines = ['""' if v == "" else (f'"{v}"' if v.startswith(" ") else v) for v in values]
    content = "text\n" + "\n".join(lines) + "\n"
    files = spark.createDataFrame([(1, "p", content)], "file_id BIGINT, path STRING, content STRING")
    recs = U.data_records(parse_upload_files(files)).orderBy("record_no")
    got = [r["t"] for r in recs.select(U.to_missing(F.col("text")).alias("t")).collect()]
    assert got == [None, None, None, None, "none", "NA today", " NA", None, None]
    kept = U.complete_records(U.data_records(parse_upload_files(files))).select("text").collect()
    assert sorted(r["text"] for r in kept) == [" NA", "NA today", "none"]


def test_no_text_column_and_header_only(spark):
    files = spark.createDataFrame(
        [(1, "a", "review\nx\ny\n"), (2, "b", "text\n"), (3, "c", "﻿Text,rating\nhi,5\n"), (4, "d", "")],
        "file_id BIGINT, path STRING, content STRING",
    )
    summary = {r["file_id"]: r for r in U.rejects_summary(parse_upload_files(files, ["file_id", "path"])).collect()}
    assert summary[1]["status"] == "no_text_column" and summary[1]["rejected"] == 2 and summary[1]["accepted"] == 0
    assert summary[2]["status"] == "ok" and summary[2]["records"] == 0
    assert summary[3]["status"] == "ok" and summary[3]["accepted"] == 1
    assert summary[4]["records"] == 0


def test_part_edge_records(spark):
    # Made-up part file: escaped quote and backslash, NULL vs empty, CRLF kept in quotes.
    content = '"a\\"b",POSITIVE,j1\n,,j1\n"",NEGATIVE,j1\n"c\\\\d","l1\r\nl2",j1\n'
    parts = spark.createDataFrame([(1, content)], "part_file_id BIGINT, content STRING")
    got = [(r["text"], r["label"]) for r in parse_part_files(parts).orderBy("line_no").collect()]
    assert got == [('a"b', "POSITIVE"), (None, None), ("", "NEGATIVE"), ("c\\d", "l1\r\nl2")]


def test_long_fields_and_lone_carriage_returns():
    long = "x" * 200_000
    records = upload_records_of(f"text,n\r\n{long},1\r\na\rb,2\n\"c\r\nd\",3")
    assert [r[5] for r in records[1:]] == [long, "a\rb", "c\r\nd"]
    parts = part_records_of(f"{long},POSITIVE,j\na\rb,NEGATIVE,j\n")
    assert [r[2] for r in parts] == [long, "a\rb"]


def test_records_of_a_long_file_are_not_held_together():
    for parse, head in ((csvfiles._upload_records, "text,n\n"), (csvfiles._part_records, "")):
        content = head + "good,1\n" * 200_000
        tracemalloc.start()
        found = sum(1 for _ in parse(content))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert found == 200_000 + bool(head) and peak < 10 * len(content)
