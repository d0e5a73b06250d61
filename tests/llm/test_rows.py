"""URL filters, the dataset manifest and spelling variants against plain Python on small invented rows."""

import itertools
from hashlib import sha256

from pyspark.sql import functions as F

from shelfstream.llm import manifest, spelling
from shelfstream.llm.hosts import Rule, judge_urls

PAGES = "page_id long, url string, host int"
OUTCOMES = "page_id long, good boolean"


def test_rules_and_odd_urls(spark):
    urls = {
        1: "HTTP://A.Example.ORG/es/x?q=/en/", 2: "http://example.org", 3: "x", 4: None, 5: "http://b.org.com/fr/1#a", 6: "//x://y.Ü.com/fr/é", 7: "http://notexample.org/es/", 8: "",
    }
    rules = (Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("allow", "com", "/fr/"))
    rows = spark.createDataFrame([(i, u, 7) for i, u in urls.items()] + [(5, urls[5], 7)], PAGES)  # one row repeats, and a column clashes
    got = judge_urls(rows, spark.createDataFrame([], OUTCOMES), rules).collect()
    assert len(got) == 9
    parts = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got}
    assert parts == {
        1: ("a.example.org", "/es/x", "example.org/es/", "block"), 2: ("example.org", "", None, "block"), 3: ("", "", None, "block"), 4: ("", "", None, "block"),
        5: ("b.org.com", "/fr/1", "com/fr/", "allow"), 6: ("y.Ü.com", "/fr/é", "com/fr/", "allow"), 7: ("notexample.org", "/es/", "org/", "allow"), 8: ("", "", None, "block"),
    }
    assert judge_urls(rows.limit(0), spark.createDataFrame([], OUTCOMES)).count() == 0


def test_hosts_borrow_from_their_neighbourhood(spark):
    # Made-up outcomes: pages below good.test are good, those below bad.test are not.
    pages, outcomes = [], []
    for i, (host, good) in enumerate(itertools.product([f"h{k}.{n}.test" for n in ("good", "bad") for k in range(20)], range(10))):
        pages.append((i, f"http://{host}/{i}", 0))
        outcomes.append((i, "good" in host if good else "good" not in host))
    pages += [(9001, "http://new.good.test/", 0), (9002, "http://new.bad.test/", 0), (9003, "http://lucky.bad.test/", 0)]
    outcomes += [(9003, True), (9003, None), (None, True)]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(pages, PAGES), spark.createDataFrame(outcomes, OUTCOMES)).collect()}
    assert [got[i].verdict for i in (9001, 9002, 9003)] == ["allow", "block", "block"]
    assert got[9002].surely_good < got[9003].surely_good < got[9001].surely_good < got[0].surely_good


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        levels.append(nodes)
    return levels


def test_manifest_equals_a_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", 2)  # so that small trees have several layers of blocks
    sizes = {None: 1, "": 3, "a": 9, "b": 10, "z": 28, "é": 100}  # in the order of their bytes
    rows = [(g, i // 2 if g == "é" else i, f"text {g} {i // 4}") for g, n in sizes.items() for i in range(n)]  # with repeated keys and rows
    df = spark.createDataFrame(rows, "g string, k long, tree string").withColumn("leaf", manifest.row_digest(F.col("g"), F.col("k"), F.col("tree")))
    df = df.withColumn("seen", F.when(F.col("k") % 5 == 0, F.sha2("tree", 256)).otherwise(F.col("leaf")))
    got = manifest.check_rows(manifest.build_manifest(df, "g", "k"), "seen").collect()

    def leaf(*values) -> str:
        return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    trees = {g: _levels([d for _, d in sorted((k, leaf(g, k, t)) for h, k, t in rows if h == g)]) for g in sizes}
    top = _levels([trees[g][-1][0] for g in sizes])
    assert len(got) == len(rows) and {r.root for r in got} == {top[-1][0]}
    want = []
    for place, g in enumerate(sizes):
        for i, own in enumerate(trees[g][0]):
            beside = []
            for levels, at in ((trees[g], i), (top, place)):
                for nodes in levels[:-1]:
                    run = at - at % 3
                    beside += nodes[run:at] + nodes[at + 1 : run + 3]
                    at //= 3
            want.append((own, trees[g][-1][0], _hash(*beside)))
    assert sorted((r.leaf, r.subroot, r.proof_sha256) for r in got) == sorted(want)
    assert all((r.folded_root == r.root) == (r.seen == r.leaf) for r in got)
    assert manifest.build_manifest(df.limit(0), "g", "k").count() == 0


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_near_words_equal_brute_force(spark):
    words = {"".join(w) for w in itertools.product("aé", repeat=7)} | {"aaaaaaaa", "aaaaaaaaé", "xaéaaaaa", "quite other"}
    long = "lorem" * 7
    words |= {long[:32], long[:33], long, long + "x", "x" + long, long.replace("m", "n", 1), "b" * 5000, "b" * 5001, "b" * 4000 + "c" + "b" * 1000}
    got = {(r.word, r.near) for r in spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == {(a, b) for a in words for b in words if _near(a, b)}


def test_spelling_variants_follow_the_common_form(spark):
    texts = ["Morning-glory MORNING " * 60, "mornin mornings " * 6 + "morningss x", None, "", "mornings1morningss"]
    runs = spelling.letter_runs(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, word int"))
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(runs).collect()}
    assert got == {"morning": (None, "morning", 120, 1, None), "mornings": ("morning", "morning", 7, 2, 120), "morningss": (None, "morningss", 2, 1, None)}
    assert spelling.spelling_variants(runs.limit(0)).count() == 0
