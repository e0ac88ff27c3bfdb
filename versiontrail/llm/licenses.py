"""Find licence notices by the Dice coefficient of word bigrams with known wordings.

A text is its lower-cased words, so line breaks, comment signs and punctuation do not matter and a
notice is found wherever it stands.  The coefficient of a stretch of words with a wording is twice the
number of distinct pairs of neighbouring words in common over the number of distinct pairs on both
sides.  Every stretch of any length counts, so words may differ, be put in or left out anywhere.

To reach a coefficient, a stretch needs a certain number of a wording's pairs, so it holds one of any few
of them, its anchors.  Only texts with an anchor are searched.  Everything is column functions, and nothing is shuffled.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versiontrail.llm.license_templates import TEMPLATES

#: A wording is found where the coefficient is at least this.
LEAST_DICE = 0.75

#: A wording, its distinct pairs, with how many pairs of its own a stretch can still reach the coefficient, and how far to look for them at first.
WORDINGS = "array<struct<license: string, pairs: array<string>, most: int, near: int>>"


def words_of(text: str) -> list[str]:
    """The words of a wording, as Spark splits texts."""
    return re.findall(r"[^\W_]+", text.lower())


def pairs_of(words: list[str]) -> list[str]:
    """Distinct pairs of neighbouring words."""
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:])))


def dice(common, own, known):
    """The coefficient, of numbers or columns."""
    return 2 * common / (own + known)


def anchors(wording: list[str], least: float) -> list[str]:
    """So many pairs of a wording that no stretch reaches ``least`` without one; long pairs are rarer in other texts."""
    needed = next((n for n in range(1, len(wording)) if dice(n, n, len(wording)) >= least), len(wording))
    return sorted(wording, key=lambda p: (-len(p), p))[: len(wording) - needed + 1]


def let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often ``body`` looks at it."""
    return F.transform(F.array(value), body)[0]


def stretches(pairs: Column, first: Column, wording: Column, least: float) -> Column:
    """The stretches from pair ``first`` on that reach ``least`` and end with a common pair that is new to them, best sort first.

    A stretch with the first pair in it again is no better than the one that starts there, so
    texts that repeat few words are not read to their end for every place.
    """
    near = F.slice(pairs, first + 1, wording["near"])
    enough = lambda n: (F.size(F.array_distinct(n)) > wording["most"]) | (F.size(n) < wording["near"]) | (F.array_position(F.slice(n, 2, F.size(n)), n[0]) > 0)
    reach = let(near, lambda n: F.when(enough(n), n).otherwise(F.slice(pairs, first + 1, F.size(pairs))))

    def found(read: Column, own: Column) -> Column:
        share = lambda pair, i: dice(i + 1, F.array_position(own, pair), F.size(wording["pairs"]))
        ends = F.transform(F.array_intersect(own, wording["pairs"]), lambda pair, i: F.struct(
            (-i - 1).alias("common"), (-share(pair, i)).alias("dice"), (F.array_position(read, pair) + 1).cast("int").alias("length"),
            first.alias("word"), wording["license"].alias("license")))
        return F.filter(ends, lambda e: -e["dice"] >= least)

    return let(reach, lambda read: let(F.array_distinct(read), lambda own: found(read, own)))


def scan_licenses(docs: DataFrame, templates=TEMPLATES, least: float = LEAST_DICE) -> DataFrame:
    """One row per notice found: ``doc_id``, ``word`` (its place, from 0), ``license``, ``dice``, ``notice`` (its words).

    Of stretches that overlap, the one with most pairs in common is named, then the one with the higher
    coefficient, ties going to the shortest, the first place and identifier.  Null and empty texts and texts
    without a notice give no row; repeated rows are reported each.
    """
    wordings = [(name, pairs_of(words_of(text))) for name, text in templates]
    most = [int(len(pairs) * (2 / least - 1)) + 1 for _, pairs in wordings]
    known = F.from_json(F.lit(json.dumps([{"license": name, "pairs": pairs, "most": n, "near": 2 * n} for (name, pairs), n in zip(wordings, most)])), WORDINGS)
    marks = sorted({pair for _, pairs in wordings for pair in anchors(pairs, least)})
    firsts = sorted({pair.split()[0] for pair in marks})

    def anchored(words: Column) -> Column:
        # Most words start no anchor, and one look at the word itself tells.
        starts = F.filter(F.transform(words, lambda w, i: F.when(w.isin(firsts), i)), lambda i: i.isNotNull())
        return F.exists(starts, lambda i: F.concat_ws(" ", F.get(words, i), F.get(words, i + 1)).isin(marks))

    # A column made by exploding is computed once, not again wherever it is used.
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")
    texts = docs.where(F.col("text") != "").select("doc_id", F.explode(F.filter(F.array(words), anchored)).alias("words"))
    pairs = F.zip_with(F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words") - 1), lambda a, b: F.concat_ws(" ", a, b))
    texts = texts.select("doc_id", "words", F.explode(F.array(pairs)).alias("pairs"))

    every = F.array(*[F.lit(pair) for pair in sorted({pair for _, pairs in wordings for pair in pairs})])
    common = lambda held, w: F.size(F.array_intersect(held, w["pairs"]))
    tried = let(F.array_intersect("pairs", every), lambda held: F.filter(known, lambda w: dice(common(held, w), common(held, w), F.size(w["pairs"])) >= least))
    texts = texts.select("doc_id", "words", "pairs", F.explode(F.filter(F.array(tried), lambda t: F.size(t) > 0)).alias("tried"))

    places = lambda w: F.filter(F.transform("pairs", lambda p, i: F.when(F.array_contains(w["pairs"], p), i)), lambda i: i.isNotNull())
    hits = F.flatten(F.transform("tried", lambda w: F.flatten(F.transform(places(w), lambda i: stretches(F.col("pairs"), i, w, least)))))
    texts = texts.select("doc_id", "words", F.explode(F.array(F.array_sort(hits))).alias("hits"))
    overlaps = lambda a, b: (a["word"] < b["word"] + b["length"]) & (b["word"] < a["word"] + a["length"])
    # The best one stays, then the best of those that it does not touch, and so on.
    kept = F.aggregate("hits", F.filter("hits", lambda h: F.lit(False)),
                       lambda held, h: F.when(F.exists(held, lambda o: overlaps(h, o)), held).otherwise(F.array_append(held, h)))
    notice = F.array_join(F.slice("words", F.col("h.word") + 1, F.col("h.length")), " ")
    return texts.select("doc_id", "words", F.explode(kept).alias("h")).select("doc_id", "h.word", "h.license", (-F.col("h.dice")).alias("dice"), notice.alias("notice"))


def license_notices(spark, sf_dir: str) -> DataFrame:
    """Every licence notice in the corpus."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
