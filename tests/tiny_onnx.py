"""A made-up three-label text classifier for tests, written as an ONNX file
by hand (the ONNX format is plain protobuf), with a word-level tokenizer.

The model sums one embedding row per token; each row holds that word's
logits for (positive, negative, neutral).
"""

from __future__ import annotations

import os
import struct

# Token -> logits (positive, negative, neutral); made up for the test.
WORDS = {
    "[PAD]": (0.0, 0.0, 0.0),
    "[UNK]": (0.0, 0.0, 0.0),
    "surges": (4.0, 0.0, 0.0),
    "slumps": (0.0, 4.0, 0.0),
    "holds": (0.0, 0.0, 3.0),
}


def _varint(n: int) -> bytes:
    out = b""
    while True:
        b = n & 0x7F
        n >>= 7
        out += bytes([b | (0x80 if n else 0)])
        if not n:
            return out


def _field(num: int, payload, wire: int = 2) -> bytes:
    key = _varint((num << 3) | wire)
    if wire == 0:
        return key + _varint(payload)
    if isinstance(payload, str):
        payload = payload.encode()
    return key + _varint(len(payload)) + payload


def _tensor(name: str, dims, data_type: int, raw: bytes) -> bytes:
    body = b"".join(_field(1, d, 0) for d in dims) + _field(2, data_type, 0)
    return body + _field(8, name) + _field(9, raw)


def _value_info(name: str, elem_type: int, dims) -> bytes:
    dim_msgs = b"".join(_field(1, _field(2, d) if isinstance(d, str) else _field(1, d, 0)) for d in dims)
    tensor_type = _field(1, elem_type, 0) + _field(2, dim_msgs)
    return _field(1, name) + _field(2, _field(1, tensor_type))


def _node(op: str, inputs, outputs, attrs: bytes = b"") -> bytes:
    return b"".join(_field(1, i) for i in inputs) + b"".join(_field(2, o) for o in outputs) + _field(4, op) + attrs


def write_model(folder: str) -> str:
    """Write ``model.onnx`` and ``tokenizer.json`` to ``folder``."""
    from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

    os.makedirs(folder, exist_ok=True)
    vocab = {w: i for i, w in enumerate(WORDS)}
    emb = b"".join(struct.pack("<3f", *WORDS[w]) for w in WORDS)
    axes = struct.pack("<q", 1)
    FLOAT, INT64 = 1, 7
    graph = (
        _field(1, _node("Gather", ["emb", "input_ids"], ["vectors"]))
        + _field(1, _node("ReduceSum", ["vectors", "axes"], ["logits"], _field(5, _field(1, "keepdims") + _field(3, 0, 0) + _field(20, 2, 0))))
        + _field(2, "tiny_classifier")
        + _field(5, _tensor("emb", [len(WORDS), 3], FLOAT, emb))
        + _field(5, _tensor("axes", [1], INT64, axes))
        + _field(11, _value_info("input_ids", INT64, ["batch", "tokens"]))
        + _field(11, _value_info("attention_mask", INT64, ["batch", "tokens"]))
        + _field(12, _value_info("logits", FLOAT, ["batch", 3]))
    )
    model = _field(1, 8, 0) + _field(8, _field(2, 13, 0)) + _field(7, graph)
    with open(os.path.join(folder, "model.onnx"), "wb") as fh:
        fh.write(model)
    tok = Tokenizer(models.WordLevel(vocab=vocab, unk_token="[UNK]"))
    tok.normalizer = normalizers.Lowercase()
    tok.pre_tokenizer = pre_tokenizers.Whitespace()
    tok.save(os.path.join(folder, "tokenizer.json"))
    return folder
