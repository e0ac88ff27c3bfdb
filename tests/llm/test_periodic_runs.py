"""Runs of repeated passages against a search that tries every period."""

from hypothesis import given, settings
from hypothesis import strategies as st

from versiontrail.llm.periodic_runs import collapse_runs, run_digests, runs_of


def runs_by_trying(words, least):
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period))
            if end > start and length >= max(least, 2 * period) and not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found)


passage = st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=9)
looped = st.lists(st.tuples(passage, st.integers(1, 5)), max_size=5).map(lambda parts: [w for words, n in parts for w in words * n])


@settings(max_examples=500, deadline=None)
@given(looped, st.sampled_from([2, 5, 12]))
def test_every_run_is_found(words, least):
    assert runs_of(words, least) == runs_by_trying(words, least)


def test_long_texts_of_one_passage():
    words = [b"so", b"on", b"and"] * 50_000
    assert runs_of(words) == [(0, 150_000, 3)]
    assert runs_of([b"on"] * 100_000) == [(0, 100_000, 1)]


def test_runs_collapse_to_their_first_period(spark):
    text = "Start " + "one two three " * 6 + "end\nof  it " + "again " * 12 + "stop"
    docs = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (2, None, None), (None, "", None), (3, "a b c", "y")], "doc_id long, text string, runs string")
    found = sorted(collapse_runs(docs).collect(), key=str)
    assert [(r["doc_id"], r["collapsed"]) for r in found if r["runs"]] == [(1, "Start one two three end of it again stop")] * 2
    assert [tuple(x) for x in next(r["runs"] for r in found if r["runs"])] == [(1, 18, 3), (22, 12, 1)]
    assert sorted((r["doc_id"] or 0, r["collapsed"]) for r in found if not r["runs"]) == [(0, ""), (2, ""), (3, "a b c")]


def test_the_longest_run_is_reported_and_ties_go_to_the_first(spark):
    text = " ".join(["x"] * 12 + ["-"] + ["a", "b"] * 6 + ["."] + ["c", "d", "e"] * 4)
    row = run_digests(spark.createDataFrame([(7, text)], "doc_id long, text string")).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (3, 0, 12, 1, 12_000)
    none = run_digests(spark.createDataFrame([(8, None)], "doc_id long, text string")).first()
    assert (none["n_runs"], none["start"], none["length"], none["period"], none["exponent_milli"]) == (0, None, None, None, None)
    assert none["runs_sha256"] == none["collapsed_sha256"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
