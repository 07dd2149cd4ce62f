"""Token files and byte-level BPE against the libraries they stand for."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from brewlake.llm import byte_bpe, token_files
from brewlake.llm.words import slices

ODD = ["", "a", "  ", " \n x", "it's  o'clock's 'll", "a\x1cb !\x1c?", "é à ü x y　", "\n\n  \t word,,\n.",
       "<|endoftext|> hi", "!!?? ,;' 's", " a  b"]


def texts():
    rng = random.Random(5)
    signs = [*" \n\t'a.sLé 1,!漢\x1c\x85—", "'ll"]
    return ODD + ["".join(rng.choice(signs) for _ in range(rng.randint(1, 40))) for _ in range(500)]


def encoded(encoder):
    (_, data, offsets), = slices([pa.record_batch({"text": pa.array(texts())})])
    ids, first = encoder(data, offsets)
    return [ids[a:b].tolist() for a, b in zip(first, first[1:])]


def test_segments_give_the_ids_of_whole_texts(tokenizers):
    import tiktoken
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    assert encoded(token_files.library_encoder(path)) == [whole.encode(t, add_special_tokens=False).ids for t in texts()]
    ranks = byte_bpe.read_ranks(os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken"))
    reference = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe = byte_bpe.ByteBpe(ranks)
    assert encoded(bpe.encode_documents) == [reference.encode_ordinary(t) for t in texts()]
    assert all(bpe.decode(bpe.encode(t)).decode() == t for t in texts()[:100])


@pytest.mark.parametrize("ids", [[], [7], [5] * 3000, [0, 2**32 - 1] * 700, list(range(5000)), [3] * 1023 + [2**31]])
def test_blocks_round_trip(ids):
    ids = np.array(ids, np.uint32)
    payload, starts = token_files.encode_blocks(ids)
    assert (token_files.decode_blocks(payload, starts, len(ids)) == ids).all()


def test_token_files_keep_order_and_ids(spark, odd_documents, scratch, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    token_files.write_token_files(odd_documents, scratch, path, end_id=2)
    rows = sorted(token_files.token_file_digests(spark, scratch).collect(), key=lambda r: r.start)
    expected = {r.doc_id: Tokenizer.from_file(path).encode(r.text or "", add_special_tokens=False).ids + [2]
                for r in odd_documents.collect()}
    assert len(rows) == 17 and [r.doc_id or -1 for r in rows[1:]] == sorted(r.doc_id or -1 for r in rows[1:])
    start = 0
    for r in rows:
        ids = np.array(expected[r.doc_id], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_decoded_text_is_the_text(odd_documents, tokenizers):
    ranks = os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")
    found = {(r.doc_id, r.decoded_sha256) for r in byte_bpe.encode_decode(odd_documents, ranks).collect()}
    assert found == {(r.doc_id, hashlib.sha256((r.text or "").encode()).hexdigest()) for r in odd_documents.collect()}
