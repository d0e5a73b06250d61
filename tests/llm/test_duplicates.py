"""Near-duplicate documents, repeated strings and near-duplicate vectors against brute force on small rows."""

import random
import re

import numpy as np
import pytest

from shelfstream.llm.near_duplicates import choose_bands, near_duplicates
from shelfstream.llm.repeats import remove_repeats
from shelfstream.llm.vectors import near_vectors

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()


def invented_texts(seed: int = 1) -> list[tuple[int, str | None]]:
    """Random word strings with exact and edited copies, made up for the test, and odd rows."""
    rng = random.Random(seed)
    rows: list[tuple[int, str | None]] = []
    for i in range(40):
        words = [rng.choice(WORDS) + str(rng.randrange(9)) for _ in range(120)]
        rows.append((i, " ".join(words)))
        if i % 4 == 0:
            rows.append((100 + i, " ".join(words)))
        if i % 3 == 0:
            for k in range(3):
                edited = list(words)
                edited[10 + 30 * k] = "changed"
                rows.append((200 + 10 * i + k, " ".join(edited)))
    return [*rows, (900, None), (901, ""), (902, "..."), (903, "two words"), (904, "Two words!"), (905, "x " * 30000)]


def links_by_force(rows, n=5, similarity=0.8):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[0-9a-z\u0080-\U0010ffff]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    return {(a, b) for a in sets for b in sets if a != b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b])}


def components(ids, links):
    low = {i: i for i in ids}
    while True:
        new = {i: min([low[i], *(low[b] for a, b in links if a == i)]) for i in ids}
        if new == low:
            return low
        low = new


def test_near_duplicates_match_brute_force(spark):
    rows = invented_texts()
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, leader string")).collect()}
    links = links_by_force(rows)
    low = components([i for i, _ in rows], links)
    assert len(got) == len(rows)
    for i, _ in rows:
        assert (got[i].n_links, got[i].class_id, got[i].kept) == (sum(a == i for a, _ in links), low[i], low[i] == i)


def test_near_duplicates_of_odd_tables(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = near_duplicates(spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "a b c")], schema)).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0, r.kept) for r in rows) == [(0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]


def test_bands_reach_the_target_recall():
    bands, rows = choose_bands(0.8, 0.995)
    assert bands * rows <= 128 and 1 - (1 - 0.8**rows) ** bands >= 0.995


def test_repeated_strings_match_brute_force(spark):
    block = "abcdefghij" * 15
    rows = [*invented_texts(2)[:60], (900, None), (901, ""), (902, "z" * 500), (903, "z" * 350), (904, block + "Q" + block[:99]), (905, "é" * 120), (906, block[3:103])]
    got = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    seen = set()
    for i, text in sorted(rows):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(raw[k : k + 100])
        kept = bytes(c for c, g in zip(raw, gone, strict=True) if not g)
        runs = bytes(gone).count(b"\0\1") + (gone[:1] == b"\1")
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(raw), sum(gone), runs, kept)


@pytest.mark.parametrize("groups", [1, 12])
def test_near_vectors_match_brute_force(spark, groups):
    rng = np.random.default_rng(groups)
    centres = rng.standard_normal((groups, 16))
    x = np.concatenate([rng.standard_normal((300, 16)), np.repeat(centres, 300 // groups, axis=0) + 0.12 * rng.standard_normal((300 // groups * groups, 16))])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [1.0, None] * 8), (9004, [1.0] * 3), (9005, [])]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    assert sum(r.n_links for r in got.values()) >= 0.97 * linked.sum()
    assert all(got[i].n_links <= linked[i].sum() for i in range(len(x)))
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, _ in odd)


def test_near_vectors_of_every_length_are_linked(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.standard_normal(16).tolist()) for i in range(50)]
    short = rng.standard_normal(8).tolist()
    rows += [(100, short), (101, short), (102, [1.0]), (103, [2.0]), (104, [-1.0]), (105, [1.0] * 5)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [got[i] for i in range(100, 106)] == [(1, 100, True), (1, 100, False), (1, 102, True), (1, 102, False), (0, 104, True), (0, 105, True)]
    assert len(got) == len(rows)
