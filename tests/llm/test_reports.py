"""The reports over a whole folder of tables, against digests formed from the texts themselves."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.test_repeated_text import brute
from versiontrail.llm import chunk_encoding, near_duplicates, nearest, repeated_text, secrets, token_files

sha = lambda data: hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, tiny):
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def ids(texts):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return plain, {i: plain.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def by_id(rows):
    return {r["doc_id"]: r for r in rows.collect()}


def test_repeated_text_equals_a_count_of_all_strings(spark, tiny, texts):
    expected = {i: (n, removed, spans, sha(kept)) for i, (n, removed, spans, kept) in brute(texts.items()).items()}
    found = by_id(repeated_text.repeated_text_removed(spark, tiny))
    assert {i: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for i, r in found.items()} == expected
    assert any(removed for _, removed, _, _ in expected.values())


def test_encoding_digests(spark, tiny, ids):
    plain, known = ids
    for i, r in by_id(chunk_encoding.encoding_digests(spark, tiny)).items():
        assert (r["n_tokens"], r["ids_sha256"]) == (len(known[i]), sha(np.array(known[i], "<u4").tobytes()))
        assert r["decoded_sha256"] == sha(plain.decode(known[i], skip_special_tokens=False).encode())


def test_token_file_index(spark, tiny, ids):
    found, start = by_id(token_files.token_file_index(spark, tiny)), 0
    for i, known in sorted(ids[1].items()):
        with_end = np.array([*known, 1], "<u4")
        assert (found[i]["start"], found[i]["n_tokens"], found[i]["ids_crc32"]) == (start, len(with_end), zlib.crc32(with_end.tobytes()))
        start += len(with_end)


def test_secret_spans_of_the_base_patterns(spark, tiny, texts):
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    kinds = ((assign, "assign", 1, 6), (re.compile("AKIA[A-Z0-9]+"), "access", 0, 20), (re.compile("[0-9a-f]+"), "hex", 0, 24))
    for i, r in by_id(secrets.secret_spans(spark, tiny)).items():
        spans = sorted((m.start(), k, name, m.end()) for k, (p, name, g, least) in enumerate(kinds) for m in p.finditer(texts[i] or "") if len(m[g]) >= least)
        base = [f"{name}:{start}:{end}" for start, _, name, end in spans]
        assert r["base_sha256"] == sha(",".join(base).encode()) and set(base) <= set(r["spans"].split(",")) | {""}
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(s[1] == k for s in spans) for k in range(3)]


def test_near_duplicate_groups(spark, tiny, texts):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = by_id(near_duplicates.near_duplicate_groups(spark, tiny))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_nearest_embeddings(spark, tiny):
    rows = {r[0]: np.array(r[1], float) for r in spark.read.parquet(f"{tiny}/embeddings.parquet").select("vec_id", "embedding").collect() if r[1] is not None}
    rows = {i: v / np.linalg.norm(v) for i, v in rows.items() if np.isfinite(v).all() and v.any()}
    found = {}
    for r in nearest.nearest_embeddings(spark, tiny).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    assert set(found) == {i for i in rows if i % 50 == 0}
    for i, ranks in found.items():
        best = sorted((-round(float(rows[i] @ v), 9), j) for j, v in rows.items() if j != i)[:5]
        assert [round(float(rows[i] @ rows[ranks[k + 1]]), 9) for k in range(5)] == [-s for s, _ in best]
