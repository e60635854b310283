"""The ONNX path agrees with the linear model it was exported from."""

from __future__ import annotations

import os
import tempfile
from types import SimpleNamespace

import pytest

from clasp.operators import onnx_model
from clasp.operators.model import LinearModel, _vocabularies, classify, score_logits
from clasp.operators.onnx_model import OnnxClassifier, classify_onnx, onnx_logits, token_counts
from clasp.sources.tables import read_table
from tests.onnx_fixture import export_linear


@pytest.fixture(scope="module")
def exported(spark, small_dir):
    model = LinearModel.load(read_table(spark, small_dir, "models"), read_table(spark, small_dir, "token_weights"), 2)
    vocab, matrix = _vocabularies([model])[model.model_id]
    graph, tokenizer = export_linear(vocab, matrix)
    folder = tempfile.mkdtemp(prefix="clasp-onnx-")
    with open(os.path.join(folder, "model.onnx"), "wb") as fh:
        fh.write(graph)
    with open(os.path.join(folder, "tokenizer.json"), "w") as fh:
        fh.write(tokenizer)
    spec = OnnxClassifier(
        os.path.join(folder, "model.onnx"), os.path.join(folder, "tokenizer.json"),
        tuple(model.labels), model.max_tokens, batch_size=3,
    )
    return model, spec


def test_onnx_labels_equal_linear_labels(spark, small_dir, exported):
    model, spec = exported
    corpus = read_table(spark, small_dir, "review_corpus").select("row_id", "text")
    a = {r["row_id"]: r["label"] for r in classify(corpus, model).collect()}
    b = {r["row_id"]: r["label"] for r in classify_onnx(corpus, spec).collect()}
    assert a == b


def test_onnx_logits_do_not_depend_on_batch_size(spark, small_dir, exported):
    model, spec = exported
    corpus = read_table(spark, small_dir, "review_corpus").select("row_id", "text")
    ref = {r["row_id"]: r["logits"] for r in score_logits(corpus, model).collect()}
    for size in (1, 64):
        other = OnnxClassifier(spec.graph, spec.tokenizer, spec.labels, spec.max_length, batch_size=size)
        got = {r["row_id"]: r["logits"] for r in onnx_logits(corpus, other).collect()}
        assert got == ref


def test_token_counts_flag_truncation(spark, exported):
    _, spec = exported
    n = spec.max_length
    df = spark.createDataFrame([(1, " ".join(["w"] * (n - 1))), (2, " ".join(["w"] * n)), (3, " ".join(["w"] * (n + 1))), (4, None)], "i INT, text STRING")
    got = {r["i"]: (r["n_tokens"], r["truncated"], r["kept_tokens"]) for r in token_counts(df, spec).collect()}
    assert got == {1: (n - 1, False, n - 1), 2: (n, False, n), 3: (n + 1, True, n), 4: (None, None, None)}


def test_supplied_classifier_labels_as_when_run_on_one_text_at_a_time(spark, small_dir):
    import numpy as np
    import onnxruntime
    from tokenizers import Tokenizer

    from clasp.plans.classification import classify_with_reference_model

    found = read_table(spark, small_dir, "model_artifacts").first()
    session = onnxruntime.InferenceSession(bytes(found["graph"]), providers=["CPUExecutionProvider"])
    tokenizer = Tokenizer.from_str(found["tokenizer"])
    tokenizer.enable_truncation(found["max_length"])
    labels = {r["row_id"]: r["label"] for r in classify_with_reference_model(spark, small_dir).collect()}
    corpus = read_table(spark, small_dir, "review_corpus").select("row_id", "text").collect()
    assert len(labels) == len(corpus)
    for row in corpus:
        if row["text"] is None:
            assert labels[row["row_id"]] is None
            continue
        ids = np.array([tokenizer.encode(row["text"]).ids], dtype=np.int64)
        (logits,) = session.run(None, {"input_ids": ids, "attention_mask": np.ones_like(ids), "token_type_ids": np.zeros_like(ids)})
        low, high = sorted(logits[0])[-2:]
        if high - low > 1e-4:  # closer ones may turn on rounding
            assert labels[row["row_id"]] == found["labels"][int(np.argmax(logits[0]))]


def test_few_texts_are_tokenized_at_once_and_the_longest_run_first(monkeypatch):
    asked, widths = [], []

    class Words:
        def encode_batch(self, texts):
            asked.append(len(texts))
            return [SimpleNamespace(ids=[1] * len(t), attention_mask=[1] * len(t), type_ids=[0] * len(t)) for t in texts]

    class Graph:
        def run(self, _, feed):
            widths.append(feed["input_ids"].shape[1])
            return [feed["input_ids"].sum(axis=1, keepdims=True)]

    monkeypatch.setattr(onnx_model, "_load", lambda spec: (Graph(), Words(), {"input_ids"}))
    spec = onnx_model.OnnxClassifier("", "", ("a",), 512, batch_size=4)
    assert onnx_model._run(spec, ["x" * n for n in range(1, 11)]).ravel().tolist() == list(range(1, 11))
    assert max(asked) == 4 and widths == [10, 8, 4]
