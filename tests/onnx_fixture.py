"""Export a linear token-weight model as a tiny ONNX graph and word-level tokenizer.

The graph is ``Gather(W, input_ids)`` followed by ``ReduceSum`` over the token
axis: the logits of a linear model.  Row 0 of ``W`` (padding and unknown
tokens) is zero.  The ``onnx`` package is not needed: the protobuf messages are
written field by field.
"""

from __future__ import annotations

import json
import struct

import numpy as np


def _varint(n: int) -> bytes:
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _key(field: int, wire: int) -> bytes:
    return _varint((field << 3) | wire)


def _int(field: int, n: int) -> bytes:
    return _key(field, 0) + _varint(n)


def _bytes(field: int, data: bytes) -> bytes:
    return _key(field, 2) + _varint(len(data)) + data


def _str(field: int, s: str) -> bytes:
    return _bytes(field, s.encode())


def _tensor(name: str, dims: list[int], data_type: int, raw: bytes) -> bytes:
    return b"".join(_int(1, d) for d in dims) + _int(2, data_type) + _str(8, name) + _bytes(9, raw)


def _value_info(name: str, elem_type: int, dims: list) -> bytes:
    shape = b"".join(
        _bytes(1, _str(2, d) if isinstance(d, str) else _int(1, d)) for d in dims
    )
    tensor_type = _int(1, elem_type) + _bytes(2, shape)
    return _str(1, name) + _bytes(2, _bytes(1, tensor_type))


def _node(inputs: list[str], outputs: list[str], op: str, attrs: bytes = b"") -> bytes:
    return b"".join(_str(1, i) for i in inputs) + b"".join(_str(2, o) for o in outputs) + _str(4, op) + attrs


def linear_onnx(matrix: np.ndarray) -> bytes:
    """ONNX model bytes: logits[n, c] = sum over tokens of matrix[input_ids[n, t], c]."""
    rows, classes = matrix.shape
    weights = _tensor("W", [rows, classes], 1, np.asarray(matrix, dtype="<f4").tobytes())
    axes = _tensor("axes", [1], 7, struct.pack("<q", 1))
    keepdims = _bytes(5, _str(1, "keepdims") + _int(3, 0) + _int(20, 2))
    graph = (
        _bytes(1, _node(["W", "input_ids"], ["gathered"], "Gather"))
        + _bytes(1, _node(["gathered", "axes"], ["logits"], "ReduceSum", keepdims))
        + _str(2, "linear")
        + _bytes(5, weights)
        + _bytes(5, axes)
        + _bytes(11, _value_info("input_ids", 7, ["batch", "tokens"]))
        + _bytes(12, _value_info("logits", 1, ["batch", classes]))
    )
    return _int(1, 8) + _bytes(7, graph) + _bytes(8, _str(1, "") + _int(2, 13))


def word_tokenizer_json(vocab: list[str]) -> str:
    """A tokenizer reading maximal runs of a-z in lower-cased text; unknown -> id 0."""
    ids = {"[UNK]": 0}
    ids.update({t: i + 1 for i, t in enumerate(vocab)})
    return json.dumps({
        "version": "1.0",
        "truncation": None,
        "padding": None,
        "added_tokens": [],
        "normalizer": {"type": "Lowercase"},
        "pre_tokenizer": {"type": "Split", "pattern": {"Regex": "[^a-z]+"}, "behavior": "Removed", "invert": False},
        "post_processor": None,
        "decoder": None,
        "model": {"type": "WordLevel", "vocab": ids, "unk_token": "[UNK]"},
    })


def export_linear(vocab: list[str], matrix: np.ndarray) -> tuple[bytes, str]:
    """(onnx bytes, tokenizer json) for a vocabulary and its (V+1, C) weight matrix.

    ``matrix`` rows follow ``vocab`` with a last all-zero row; the exported
    matrix moves that zero row to id 0.
    """
    exported = np.vstack([np.zeros((1, matrix.shape[1])), matrix[: len(vocab)]])
    return linear_onnx(exported), word_tokenizer_json(vocab)
