"""Spelling variants: words that differ by one letter, grouped under the form that is used most.

The words form a trie, stored as a table of edges.  A search state is a word, a node of the trie,
what is left of the word, and whether an edit has been made.  Level by level the states are
joined with the edges below their nodes; before the edit every other letter may follow (in place of the
next one or in front of it), after it only the next one.  States that end at a word are neighbours.

Each word is searched from its middle onwards, in a trie of the words and in one of the words read
backwards, since an edit leaves one half as it is.  So no state starts near the crowded root.  An
edge also knows which remainders may follow below it, which ends most wrong ways at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.text import mix, prefix_sums
from shelfstream.session import new_workspace

LETTERS = "[A-Za-z\\u00C0-\\u00FF]"
LEAST_LETTERS = 7
LEAST_COUNT = 2
DOMINANCE = 10  # a form is used at least so many times as often as its variant
DEEPEST = 32  # levels of the trie; longer words are compared by their deletions
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(documents: DataFrame, least: int = LEAST_LETTERS) -> DataFrame:
    """``doc_id`` and ``word`` for every maximal run of at least ``least`` letters, with A to Z in lower case; null texts have none."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least},}}"), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("run")).select("doc_id", F.translate("run", _UPPER, _LOWER).alias("word"))


def _bit(value: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(value, F.lit(64)).cast("int"))


def _both_ways(words: DataFrame) -> DataFrame:
    return words.select("word", F.explode(F.array(F.struct(F.lit(0).alias("way"), F.col("word").alias("key")), F.struct(F.lit(1).alias("way"), F.reverse("word").alias("key")))).alias("k")).select(
        "word", "k.*", F.length("word").alias("size")
    )


def _edges(keys: DataFrame) -> DataFrame:
    """The edges of both tries from the depth on where a search can arrive, with the remainders below as bit sets of their lengths and hashes."""
    depths = F.sequence(F.floor((F.col("size") - 1) / 2).cast("int"), F.col("size") - 1)
    cut = keys.select("way", "key", F.explode(depths).alias("depth"))
    rest = F.substr("key", F.col("depth") + 2)
    return cut.groupBy("depth", "way", F.left("key", F.col("depth")).alias("node"), F.substr("key", F.col("depth") + 1, F.lit(1)).alias("letter")).agg(
        F.bit_or(_bit(F.length(rest))).alias("lengths"), F.bit_or(_bit(F.xxhash64(rest))).alias("rests")
    )


def _advance(states: DataFrame, edges: DataFrame) -> DataFrame:
    """The states one level further down, all with their edit made."""
    following = F.left("rest", F.lit(1))
    after = F.substr("rest", F.lit(2))
    ways = states.withColumns({"following": following, "matched": after, "n": F.length("rest")}).join(edges, ["way", "node"])
    seen = {c: (_bit(F.length(c)), _bit(F.xxhash64(c))) for c in ("rest", "matched")}

    def may_follow(rest: str) -> Column:
        length, content = seen[rest]
        return (F.col("lengths").bitwiseAND(length) != 0) & (F.col("rests").bitwiseAND(content) != 0)

    same = F.col("letter") == F.col("following")
    replaced = (F.col("n") > 0) & may_follow("matched") & (F.col("edited") == same)
    inserted = ~F.col("edited") & ~same & may_follow("rest")
    left = F.array_compact(F.array(F.when(replaced, F.col("matched")), F.when(inserted, F.col("rest"))))
    return ways.where(replaced | inserted).select("word", "way", F.concat("node", "letter").alias("node"), F.explode(left).alias("rest"), F.lit(True).alias("edited"))


def _trie_neighbours(words: DataFrame, work: str) -> DataFrame | None:
    """Pairs ``word``, ``near`` of words of up to ``DEEPEST`` letters, each at least in one direction."""
    spark = words.sparkSession
    keys = _both_ways(words.where(F.length("word") <= DEEPEST))
    deepest = keys.agg(F.max("size"), F.min("size")).first()
    if deepest[0] is None:
        return None
    _edges(keys).write.partitionBy("depth").parquet(f"{work}/edges")
    edges = spark.read.parquet(f"{work}/edges")
    begin = F.floor((F.col("size") + F.col("way")) / 2)
    found = []
    for depth in range(deepest[1] // 2, deepest[0]):
        states = keys.where((begin <= depth) & (F.col("size") >= depth)).select(
            "word", "way", F.left("key", F.lit(depth)).alias("node"), F.substr("key", F.lit(depth + 1)).alias("rest"), F.lit(False).alias("edited")
        )
        if found:
            states = states.union(found[-1].where("rest != ''"))
        path = f"{work}/states/{depth}"
        _advance(states, edges.where(F.col("depth") == depth).drop("depth")).write.parquet(path)
        found.append(spark.read.parquet(path))
    ends = reduce(DataFrame.union, found).where("rest = ''")
    return ends.select("word", F.when(F.col("way") == 0, F.col("node")).otherwise(F.reverse("node")).alias("near"))


def _deletions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of every word without one of its letters, with the place of the letter; place -1 stands for any, and for the whole word."""
    for b in batches:
        for word, id_ in zip(b.column("word").to_pylist(), b.column("id").to_pylist(), strict=True):
            codes = np.frombuffer(word.encode("utf-32-le"), "<u4")
            sums, inverses = prefix_sums(codes)
            without = mix(sums[:-1] + (sums[-1] - sums[1:]) * inverses[1])
            new = np.append(True, codes[1:] != codes[:-1])  # any letter of a run of equal ones gives the same word
            hashes = np.concatenate([without, without[new], mix(sums[-1:])])
            place = np.concatenate([np.arange(len(codes)), np.full(new.sum() + 1, -1)])
            whole = np.arange(len(hashes)) == len(hashes) - 1
            for at in range(0, len(hashes), 1 << 16):
                part = slice(at, at + (1 << 16))
                ids = pa.repeat(pa.scalar(id_, pa.int64()), len(hashes[part]))
                yield pa.RecordBatch.from_arrays([ids, pa.array(hashes[part].view(np.int64)), pa.array(place[part]), pa.array(whole[part])], ["id", "hash", "place", "whole"])


def _long_neighbours(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``near`` of which one has more than ``DEEPEST`` letters, each at least in one direction."""
    long = words.where(F.length("word") >= DEEPEST).select("word", F.xxhash64("word").alias("id"))
    cut = long.mapInArrow(_deletions, "id long, hash long, place long, whole boolean")
    a, b = cut.where("place >= 0 or whole"), cut.where("place >= 0 or not whole").toDF("near_id", "hash", "place", "_")
    pairs = a.join(b, ["hash", "place"]).where("id != near_id").select("id", "near_id").distinct()
    named = pairs.join(long, "id").join(long.toDF("near", "near_id"), "near_id")
    return named.where(F.greatest(F.length("word"), F.length("near")) > DEEPEST).where(F.levenshtein("word", "near", 1) == 1).select("word", "near")


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs ``word``, ``near`` of distinct ``words`` (one column, ``word``) that differ by one inserted, deleted or replaced code point."""
    work = new_workspace(words.sparkSession, "near-words")
    pairs = _long_neighbours(words)
    short = _trie_neighbours(words, work)
    pairs = pairs if short is None else pairs.union(short)
    return pairs.union(pairs.select("near", "word")).distinct()


def _roots(forms: DataFrame, most: int, work: str) -> DataFrame:
    """The last form that each word of ``forms`` leads to.

    A form is ``DOMINANCE`` times as frequent as its variant, so the count ``most`` bounds the length
    of a chain; every join doubles the distance covered.
    """
    roots, covered = forms.toDF("word", "root"), 1
    while DOMINANCE**covered <= most:
        further = roots.toDF("root", "further")
        roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")).write.parquet(f"{work}/roots/{covered}")
        roots = forms.sparkSession.read.parquet(f"{work}/roots/{covered}")
        covered *= 2
    return roots


def spelling_variants(runs: DataFrame) -> DataFrame:
    """One row per distinct ``word`` of ``runs`` with at least ``LEAST_LETTERS`` letters and ``LEAST_COUNT`` occurrences.

    ``n`` counts its occurrences and ``n_near`` the words that differ from it by one letter.
    ``form`` is the most frequent of these (of equally frequent ones the first in code point order), if it is
    ``DOMINANCE`` times as frequent, else null; ``form_n`` is its count.  ``root`` is the last form
    reached by following forms, or the word itself.  Null words are left out.
    """
    spark, work = runs.sparkSession, new_workspace(runs.sparkSession, "spelling")
    counts = runs.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_COUNT)
    counts.write.parquet(f"{work}/words")
    words = spark.read.parquet(f"{work}/words")

    near = near_words(words.select("word")).join(words.toDF("near", "near_n"), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    common = -F.col("best.rank") >= DOMINANCE * F.col("n")
    judged = words.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, -F.col("best.rank")).alias("form_n")
    )
    judged.write.parquet(f"{work}/judged")
    judged = spark.read.parquet(f"{work}/judged")
    most = words.agg(F.max("n")).first()[0] or 0
    roots = _roots(judged.where("form is not null").select("word", "form"), most, work)
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
