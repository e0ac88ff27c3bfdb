"""Encoding against the tokenizers library itself, and the token table against a plain list of ids."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from versiontrail.llm import chunk_encoding, token_files
from versiontrail.llm.encoding import TextEncoder, tokenizer_json
from versiontrail.session import scratch_path

PLAIN = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
FAST = TextEncoder(tokenizer_json())
BYTE_LEVEL = TextEncoder(tokenizer_json("byte_bpe_50k.json"))


def plain_ids(text):
    return PLAIN.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from(list("#!*abTé'sSßΣİ.,;1 \n\t́ ᾿日ª")), max_size=60))
def test_chunked_ids_and_text_equal_the_library(text):
    encoder = chunk_encoding.ChunkEncoder(FAST, chunk_bytes=4)
    ids = encoder.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == plain_ids(text)
    assert FAST.decode(ids) == PLAIN.decode(plain_ids(text), skip_special_tokens=False)


def test_chunks_join_up_and_follow_content():
    text = " ".join(f"wörd{i * i % 97}" for i in range(5000))
    chunks, key = chunk_encoding.cut(text, 64)
    assert "".join(chunks) == text and len(chunks) > 100 and key > 0
    moved = chunk_encoding.cut("a new start " + text, 64)[0]
    assert len(set(chunks) & set(moved)) >= len(set(chunks)) - 2


def test_a_tokenizer_that_keeps_blanks_sees_whole_texts():
    assert not BYTE_LEVEL.by_word
    text = "Two  words\n and more"
    ids = chunk_encoding.ChunkEncoder(BYTE_LEVEL, chunk_bytes=4).encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == BYTE_LEVEL.tokenizer.encode(text, add_special_tokens=False).ids
    assert BYTE_LEVEL.decode(ids) == text


def test_documents_encode_and_decode(odd_docs):
    found = chunk_encoding.encode_documents(odd_docs).collect()
    texts = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    expected = [(i, plain_ids(t), PLAIN.decode(plain_ids(t), skip_special_tokens=False)) for i, t in texts]
    assert sorted(((r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist(), r["decoded"]) for r in found), key=str) == sorted(expected, key=str)
    assert chunk_encoding.encode_documents(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 5000])
def test_codes_give_back_any_id(n):
    rng = np.random.default_rng(n)
    ids = (rng.integers(0, 2**32, n) >> rng.integers(0, 32, n)).astype("<u4")
    packed = token_files.PackedIds(token_files.pack(ids))
    assert packed.all().tolist() == ids.tolist() and len(packed) == n
    assert [packed[i] for i in range(0, n, 7)] == ids[::7].tolist()
    with pytest.raises(IndexError):
        packed[n]


def test_token_table_round_trip(spark, odd_docs):
    path = scratch_path(spark, "test-tokens")
    token_files.write_token_table(odd_docs, path, segment_ids=1000)
    segments = spark.read.parquet(path)
    assert segments.count() > 2
    rows = sorted(((r["doc_id"], r["text"]) for r in odd_docs.collect()), key=lambda r: (r[0] is not None, r[0]))
    start, expected = 0, []
    for doc_id, text in rows:
        ids = [*plain_ids(text), token_files.END_ID]
        expected.append((doc_id, start, ids))
        start += len(ids)
    found = token_files.read_token_table(segments).collect()
    assert sorted((r["start"], r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in found) == sorted((s, i, t) for i, s, t in expected)
    first = segments.where("part_start = 0").orderBy("part").first()
    assert token_files.token_at(segments, first["part"], first["segment"], 2) == expected[0][2][2]


def test_empty_token_table(spark, odd_docs):
    path = scratch_path(spark, "test-tokens")
    token_files.write_token_table(odd_docs.limit(0), path)
    assert token_files.read_token_table(spark.read.parquet(path)).count() == 0
