"""Operators on texts against brute force, on small rows that the tests build."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from clasp.llm import byte_bpe, line_templates, packing, quality_model, quality_rules, repeated_text, sharding
from clasp.llm import shingle_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, shard_note string"


def made_up_texts(count: int, seed: int = 1) -> list[str]:
    """Invented texts: near copies, shared passages, repeated lines, and odd ones."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdeéñ", k=pick.randint(2, 7))) for _ in range(400)]
    say = lambda n: " ".join(pick.choices(words, k=n))
    passage, base = say(60), say(150).split()
    texts = [say(pick.randint(30, 200)) + "." for _ in range(count)]
    texts += [f"{say(40)}\n{passage}\n{say(50)}." for _ in range(6)]
    for _ in range(12):
        copy = base[:]
        copy[pick.randrange(len(copy))] = pick.choice(words)
        texts.append(" ".join(copy))
    return texts + [texts[0], texts[0], "", " ", "one", "two words", "ab" * 700, "ab" * 300 + "é" * 200, "x\ny\n" * 200]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "n") for i, t in enumerate(made_up_texts(60))]
    return spark.createDataFrame([*rows, (None, None, None), (3, rows[3][1], "n"), (3, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _repeats(texts: list[str], length: int) -> list[bytes]:
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - length + 1):
            seen[d[i : i + length]] = seen.get(d[i : i + length], 0) + 1
    kept = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        kept.append(np.frombuffer(d, np.uint8)[~gone].tobytes())
    return kept


@pytest.mark.parametrize("most_blocks", [1 << 16, 1])
def test_repeats_match_brute_force(docs, most_blocks):
    rows = docs.collect()
    expected = sorted(zip([str(r.doc_id) for r in rows], _repeats([r.text for r in rows], 200)))
    got = repeated_text.remove_repeats(docs, most_blocks=most_blocks).collect()
    assert sorted((str(r.doc_id), r.kept_bytes) for r in got) == expected
    assert all(r.n_bytes - sum(s.end - s.begin for s in r.removed) == len(r.kept_bytes) for r in got)


def test_repeats_leave_whole_characters(docs):
    for row in repeated_text.remove_repeats(docs, whole_characters=True).collect():
        row.kept_bytes.decode("utf-8")


def _groups(rows, width: int, percent: int) -> list[tuple]:
    sets = []
    for r in rows:
        words = WORD.findall((r.text or "").lower())
        sets.append({tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1)))})
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    least = {}
    for g, r in zip(group, rows):
        if r.doc_id is not None:
            least[g] = min(least.get(g, r.doc_id), r.doc_id)
    return sorted((str(r.doc_id), len(s), str(least.get(g))) for r, s, g in zip(rows, sets, group))


def test_similar_texts_match_brute_force(docs):
    got = shingle_join.join_similar_texts(docs).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == _groups(docs.collect(), 4, 85)


def test_one_of_each_group_stays(docs):
    kept = shingle_join.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.where(F.col("text").rlike(r"\S")).collect()]
    firsts = {g for _, n, g in _groups(docs.collect(), 4, 85) if n}
    assert len(ids) == len(set(ids)) and set(map(str, ids)) <= firsts


def test_quality_measures_match_a_plain_count(docs):
    for r in quality_rules.judge_texts(docs).collect():
        text = r.text or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        repeated = {w for w in windows if windows.count(w) > 1}
        covered = {i + k for i, w in enumerate(windows) if w in repeated for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert not (r.base_failed and r.kept)


def test_line_rules_drop_menus_and_keep_prose(spark):
    # Made up for the test.
    text = "Home | News | Sport | About\nThe river rose overnight, and the bridge was closed.\nAll rights reserved."
    row = quality_rules.clean_lines(spark.createDataFrame([(text,)], "text string")).first()
    assert row.clean_text == "The river rose overnight, and the bridge was closed."


def test_recurring_lines_stay_in_their_first_document(spark):
    # Made up for the test: one fixed line, and one with a variable field.
    rows = [(i, f"Body number {'abcdefghijklmnop'[i]} is its own.\nFollow us for more news\nPage {i} of 99 printed today")
            for i in range(16)]
    out = {r.doc_id: r for r in line_templates.drop_recurring_lines(
        spark.createDataFrame([*rows, (None, None)], "doc_id bigint, text string")).collect()}
    assert out[0].text == rows[0][1]
    assert all(out[i].text == rows[i][1].split("\n")[0] or "Body" in out[i].text for i in range(1, 16))
    assert all("Follow us" not in out[i].text and "printed" not in out[i].text for i in range(1, 16))
    assert out[None].text is None and out[None].n_lines == 0


def test_short_lines_recur_by_themselves(spark):
    # Made up for the test.
    rows = [(i, f"Read more\n{1900 + i}\nAdvertisement") for i in range(12)]
    out = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.text for r in out} == {i: text if i == 0 else str(1900 + i) for i, text in rows}


def test_templates_with_the_same_leading_words_are_told_apart(spark):
    # Made up for the test.
    names = [a + b for a in "bcdfg" for b in "aeiou"]
    rows = [(i, f"Body{name}\nThis post was {'shared from' if i % 2 else 'written by'} {name}") for i, name in enumerate(names)]
    out = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.text for r in out} == {i: text if i < 2 else text.split("\n")[0] for i, text in rows}


def test_encoding_equals_tiktoken_and_decodes_back(docs):
    import tiktoken

    path = byte_bpe.vocabulary_path("byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path),
                              special_tokens={})
    encoded = byte_bpe.encode_texts(docs.withColumn("copy", F.col("text")), path, offsets=True)
    for r in encoded.withColumn("back", byte_bpe.decode_ids("token_ids", path)).collect():
        assert r.token_ids == plain.encode_ordinary(r.copy or "")
        assert r.back == (r.copy or "").encode()
        assert r.token_starts == np.cumsum([0, *(len(plain.decode_bytes([i])) for i in r.token_ids)])[:-1].tolist()


def test_pieces_equal_the_tokenizers_library(docs):
    from tokenizers import Tokenizer

    path = byte_bpe.vocabulary_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.token_pieces(docs.withColumn("copy", F.col("text")).where("doc_id <> 3"), path, capacity=64)
    found: dict = {}
    for r in packing.pack(pieces, capacity=64).collect():
        found.setdefault(r.doc_id, []).append(r)
    for rows in found.values():
        rows.sort(key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in rows]).tolist()
        assert ids == [*library.encode(rows[0].copy or "", add_special_tokens=False).ids, 0]
        assert all(r.length == 64 for r in rows[1:])
        assert [r.start for r in rows] == list(np.cumsum([0, *(r.length for r in rows)])[:-1])
    places = sorted((r.sequence_id, r.offset, r.length) for rows in found.values() for r in rows)
    for _, group in itertools.groupby(places, key=lambda p: p[0]):
        end = 0
        for _, offset, length in group:
            assert offset == end
            end += length
        assert end <= 64


@pytest.mark.parametrize("lengths, fewest", [([6, 4, 6, 4, 5, 5], 3), ([7] * 5 + [3] * 5, 5), ([6, 6, 6], 3), ([1] * 25, 3),
                                             ([4, 4, 4, 3, 3, 3, 3, 3, 3], 3), ([], 0)])
def test_bins_are_as_few_as_can_be(lengths, fewest):
    assert sum(n for _, n in packing.complete_bins(np.bincount(np.array(lengths, int), minlength=11))) == fewest


def test_shards_are_even_and_keep_equal_texts_together(docs):
    rows = sharding.shard_documents(docs, shards=4, block_size=16).collect()
    assert len(rows) == docs.count() and "shard_note" in rows[0].asDict()
    sums = np.bincount([r.shard for r in rows], [r.size for r in rows])
    assert sums.max() - sums.min() <= 100
    assert len({(r.text_crc32, r.size) for r in rows}) == len({(r.text_crc32, r.size, r.shard) for r in rows})
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_classifier_on_held_out_documents(spark, mid_dir):
    docs = spark.read.parquet(os.path.join(mid_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(mid_dir, "labels.parquet")).selectExpr(
        "doc_id", "quality = 1 and toxic = 0 as good")
    model = quality_model.fit(docs, labels.where("doc_id % 4 <> 0"))
    judged = quality_model.judge_quality(docs, model, ["source", "lang"]).join(labels.where("doc_id % 4 = 0"), "doc_id")
    right, count = judged.selectExpr("avg(cast(kept = good as int))", "count(*)").first()
    assert count > 50 and right > 0.85


def test_sparse_sites_lean_on_the_level_above(spark):
    rows = [("big", "a", 3.0)] * 400 + [("big", "b", -3.0)] + [("poor", "a", -3.0)] * 400 + [(None, None, -3.0)]
    rates = {(r["host"], r["path"]): r["_llm_rate"] for r in quality_model.add_rate_of_others(
        spark.createDataFrame(rows, "host string, path string, _llm_evidence double"), ["host", "path"]).collect()}
    assert rates["big", "a"] > 0.9 and rates["poor", "a"] < 0.1
    assert 0.2 < rates["big", "b"] < rates["big", "a"] and rates[None, None] > rates["poor", "a"]


def test_site_rates_equal_a_count_without_the_document(spark, monkeypatch):
    monkeypatch.setattr(quality_model, "_prior_strength", lambda rates: 10.0)
    random = np.random.default_rng(3)
    rows = [(i, str(random.choice(["a", "b"])), str(random.choice(["x", "y", "z"])), float(random.normal(0, 3))) for i in range(40)]
    rows += [(40, None, None, 2.0), (41, None, "x", -500.0), (42, "alone", None, 500.0)]
    table = spark.createDataFrame(rows, "doc_id int, host string, path string, _llm_evidence double")
    got = {r.doc_id: r["_llm_rate"] for r in quality_model.add_rate_of_others(table, ["host", "path"]).collect()}
    good = {row[0]: 1 / (1 + np.exp(-row[3])) for row in rows}
    for doc, host, path, _ in rows:
        rate, strength = 0.5, 2.0
        others = [row for row in rows if row[0] != doc]
        for group in (others, [r for r in others if r[1] == host], [r for r in others if r[1:3] == (host, path)]):
            rate = (rate * strength + sum(good[r[0]] for r in group)) / (strength + len(group))
            strength = 10.0
        assert abs(got[doc] - rate) < 1e-9
    assert len(got) == len(rows)


def test_empty_tables(spark, nothing):
    assert sharding.shard_documents(nothing).count() == 0
    assert repeated_text.remove_repeats(nothing).count() == 0
    assert shingle_join.join_similar_texts(nothing).count() == 0
    assert line_templates.drop_recurring_lines(nothing).count() == 0
    assert quality_rules.judge_texts(nothing).count() == 0
    path = byte_bpe.vocabulary_path("byte_bpe_50k.json")
    assert packing.pack(packing.token_pieces(nothing, path)).count() == 0
    labels = spark.createDataFrame([], "doc_id bigint, good boolean")
    assert quality_model.judge_quality(nothing, quality_model.fit(nothing, labels), ["shard_note"]).count() == 0
