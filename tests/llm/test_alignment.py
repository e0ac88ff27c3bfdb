"""Alignment of two tokenizers against the tokenizers themselves and a comparison of all token pairs."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from versiontrail.llm.alignment import Aligner, align_documents, alignment_digests, byte_letters, byte_level_side, count_links, pair_counts, piece_side
from versiontrail.session import materialize


@pytest.fixture(scope="module")
def brute():
    """Per text: ids of both sides, groups and overlapping pairs, by comparing every token with every other."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = byte_letters()

    def spans(ids, data):
        out, at = [], 0
        for i, token in zip(ids, data):
            out.append((i, at, at + len(token)))
            at += len(token)
        return out

    def align(text):
        if not text:
            return [], [], "", []
        a = first.encode(" " + text, add_special_tokens=False).ids
        b = second.encode(text)
        data_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        pieces = [second.id_to_piece(i) for i in b]
        data_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not b"".join(data_a) == b"".join(data_b) == (" " + text).encode():
            return [], [], "", []
        a, b = spans(a, data_a), spans(b, data_b)
        pairs = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for *_, e in a} & {e for *_, e in b}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)))
            start = end
        return a, b, ";".join(groups), pairs

    return align


def expected(rows, align):
    held = Counter()
    for _, text in rows:
        held.update(set(align(text)[3]))
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    out = []
    for doc, text in rows:
        a, b, groups, pairs = align(text)
        counts = [held[p] for p in pairs]
        n_best = sum(held[p] == best[p[0]] for p in pairs)
        digest = hashlib.sha256(groups.encode()).hexdigest() if a else ""
        out.append((doc, len(a), len(b), groups.count(";") + bool(a), len(pairs), n_best, sum(counts), digest))
    return sorted(out, key=str)


def test_odd_texts_are_aligned_as_pairwise_comparison_says(spark, odd_docs, brute, tmp_path):
    more = spark.createDataFrame([(100, "▁ drawn as a space"), (101, "two  blanks\u00a0and \ufb01"), (102, "\u0000 zero"), (103, " ends in a blank "), (104, "tab\t a\n b  \n c"), (105, "\u3000 wide")], "doc_id long, text string")
    docs = odd_docs.unionByName(more, allowMissingColumns=True)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect() if not r["text"] or len(r["text"]) < 5000]
    path = f"{tmp_path}/documents.parquet"
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(path)
    assert sorted(map(tuple, alignment_digests(spark, str(tmp_path)).collect()), key=str) == expected(rows, brute)


def test_counts_are_of_the_whole_corpus_whatever_the_blocks(spark, tiny, brute):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").where("length(text) < 1500")
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    aligned = materialize(align_documents(docs.repartition(3), block_chars=4000))
    assert aligned.where("pairs IS NOT NULL").count() > 10
    found = count_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum").collect()
    assert sorted(map(tuple, found), key=str) == [r[:-1] for r in expected(rows, brute)]
    held = Counter(p for _, text in rows for p in set(brute(text)[3]))
    assert {(r["a"], r["b"]): r["documents"] for r in pair_counts(aligned).collect()} == held


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert count_links(materialize(align_documents(docs))).count() == 0


def test_memory_of_a_block_stays_a_small_multiple_of_its_text():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json") as spec, open(f"{folder}/piece_bpe_32k.model", "rb") as model:
        aligner = Aligner(byte_level_side(spec.read()), piece_side(model.read()))
    words = random.Random(5)
    known = ["the", "history", "of", "employers", "unremarkable", "versions", "a", "keeps"]
    texts = [" ".join(words.choices(known, k=300)) for _ in range(600)]
    aligner.align(texts[:1], 0)
    tracemalloc.start()
    aligner.align(texts, 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30 * sum(map(len, texts))
