"""Byte-level BPE by a sentencepiece model that is written straight from a rank file.

The model needs no training: each token of the vocabulary becomes a piece, its
bytes shown as one printable character each, scored by its negative rank, so
that sentencepiece merges in rank order.  Normalisation is switched off.
Pre-tokens are found by the split pattern and encoded one by one; decoding maps
ids back to their bytes.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from brewlake.llm.segments import SegmentEncoder
from brewlake.llm.words import slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters that stand for the 256 byte values; none is white space or has a meaning to sentencepiece.
BYTE_CHARS = "".join(chr(0x4E00 + b) for b in range(256))
_TO_CHARS = {b: c for b, c in enumerate(BYTE_CHARS)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a file that has a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _varint(n: int) -> bytes:
    out = bytearray()
    n &= (1 << 64) - 1
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _number(field: int, n: int) -> bytes:
    return _varint(field << 3) + _varint(n)


def _bytes(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """The serialized model: one piece per rank in order, then the unknown piece that the format asks for."""
    pieces = []
    for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
        text = token.decode("latin-1").translate(_TO_CHARS).encode()
        pieces.append(_bytes(1, _bytes(1, text) + _varint(2 << 3 | 5) + struct.pack("<f", -float(rank))))
    pieces.append(_bytes(1, _bytes(1, b"<unk>") + _number(3, 2)))
    trainer = (_number(3, 2) + _number(4, len(pieces)) + _number(40, len(pieces) - 1)  # BPE, size, unknown id
               + _number(41, -1) + _number(42, -1) + _number(43, -1))  # no begin, end or padding piece
    normalizer = _bytes(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(pieces) + _bytes(2, trainer) + _bytes(3, normalizer)


class ByteBpe:
    """Encoder and decoder for a rank file whose ranks run from 0 without gaps."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        import regex
        from sentencepiece import SentencePieceProcessor

        self.ranks = ranks
        self.tokens = sorted(ranks, key=ranks.get)
        if [ranks[t] for t in self.tokens] != list(range(len(ranks))):
            raise ValueError("ranks must run from 0 without gaps")
        self.split = regex.compile(pattern).findall
        self.model = SentencePieceProcessor(model_proto=sentencepiece_model(ranks))
        self.encode_documents = SegmentEncoder(self._encode_segments)

    def _encode_segments(self, segments: list[str]) -> list[list[int]]:
        """Pre-tokens that are in the vocabulary have their own id; sentencepiece merges the others."""
        pre_tokens = [[p.encode() for p in self.split(s)] for s in segments]
        unknown = list({p for s in pre_tokens for p in s if p not in self.ranks})
        ids = dict(zip(unknown, self.model.encode([p.decode("latin-1").translate(_TO_CHARS) for p in unknown],
                                                  num_threads=1)))
        return [[i for p in s for i in ((self.ranks[p],) if p in self.ranks else ids[p])] for s in pre_tokens]

    def encode(self, text: str) -> list[int]:
        data = np.frombuffer(text.encode(), np.uint8)
        return self.encode_documents(data, np.array([0, len(data)]))[0].tolist()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def rank_file_encoder(path: str) -> ByteBpe:
    """The encoder of a rank file, kept while the Python process lives."""
    return ByteBpe(read_ranks(path))


def encode_decode(documents: DataFrame, rank_file: str, keep_ids: bool = False) -> DataFrame:
    """Encode every document's whole text and decode its ids again.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas), decoded_sha256 (of the decoded bytes)
    and, on request, the decoded text and the ids themselves.  A null text counts as empty: no ids, no bytes.
    Repeated rows are all returned.  The rank file must lie where every executor can read it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = rank_file_encoder(rank_file)
        decimal = [str(i) for i in range(len(bpe.tokens))]
        for rows, data, offsets in slices(batches):
            flat, first = bpe.encode_documents(data, offsets)
            out: dict = {"doc_id": rows.column("doc_id"), "n_tokens": np.diff(first), "ids_sha256": [],
                         "decoded_sha256": []}
            texts, kept = [], []
            for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                ids = flat[a:b].tolist()
                decoded = bpe.decode(ids)
                out["ids_sha256"].append(hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                out["decoded_sha256"].append(hashlib.sha256(decoded).hexdigest())
                if keep_ids:
                    texts.append(decoded.decode())
                    kept.append(ids)
            if keep_ids:
                out |= {"decoded": pa.array(texts, pa.string()), "ids": pa.array(kept, pa.list_(pa.int32()))}
            yield pa.RecordBatch.from_pydict(out)

    more = ", decoded string, ids array<int>" if keep_ids else ""
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string{more}")
