"""Personal data, page extraction, piece encoding, language and classifier operators on small invented rows."""

import itertools
import os
import random

import numpy as np
import pyarrow as pa

import corpus_pipeline
from shelfstream.llm.contamination import common_subsequence, find_leaks
from shelfstream.llm.extraction import main_text
from shelfstream.llm.language import detect_languages, fit_languages, forward_backward
from shelfstream.llm.pieces import MODEL_FILE, Pieces, Searched, best_of_texts, encode_documents
from shelfstream.llm.privacy import mask_personal_data, personal_spans, span_list
from shelfstream.llm.quality import score_quality
from shelfstream.llm.text import ngram_hashes, word_hashes
from shelfstream.llm.toxicity import fit_toxicity, score_toxicity

DOCS = "doc_id long, text string"


def test_word_hashes_do_not_depend_on_their_place():
    words, at = word_hashes(pa.array(["One two, one", None, "", "two" + " " * 300_000 + "ONE"]))
    assert at.tolist() == [0, 3, 3, 3, 5]
    assert words[0] == words[2] == words[4] and words[1] == words[3] and words[0] != words[1]
    _, starts = ngram_hashes(words, at, 2)
    assert starts.tolist() == [0, 2, 2, 2, 3]


def test_personal_spans(spark):
    # The addresses and numbers are made up for the test.
    text = "ü a@b.com%x@y.org 10.0.0.1 300.1.1.1 4111 1111 1111 1111 4111 1111 1111 1112 +49 (30) 1234-567 IBAN DE89 3704 0044 0532 0130 00."
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, " ".join(f"u{i}@ex.org" for i in range(200)))], DOCS)
    got = {r.doc_id: (r.base, r.all) for r in personal_spans(rows).select("doc_id", span_list(True).alias("base"), span_list(False).alias("all")).collect()}
    place = lambda s: f"{text.index(s)}:{text.index(s) + len(s)}"
    assert got[1][0] == f"email:2:9,email:9:17,ip:{place('10.0.0.1')},phone:{place('+49 (30) 1234-567')}"
    assert got[1][1].startswith(got[1][0]) and f"iban:{place('DE89 3704 0044 0532 0130 00')}" in got[1][1]
    assert got[2] == got[3] == ("", "")
    assert got[4][0].split(",")[150] == "email:" + ":".join(str(sum(len(f"u{i}@ex.org ") for i in range(150)) + d) for d in (0, 11))
    masked = {r.doc_id: r.text for r in mask_personal_data(rows).collect()}
    assert masked[2] is None and masked[3] == "" and "a@b.com" not in masked[1] and "300.1.1.1" in masked[1]


def test_main_text_follows_the_template(spark):
    def page(body: str) -> str:
        return f"<html><head><title>t</title></head><body><nav><a>Menu</a></nav><div class='ad'>Buy</div><div id=story>{body}</div><div>Elsewhere</div><footer>F</footer>"

    body = "<h1>Tom &amp; Ann {}</h1><p>a<b>b</b>\n c<br>d<p>long enough text {}<div class='comments'>no</div><script>var x='<p>';</script>"
    rows = [(i, f"http://h.example/{i}", page(body.format(i, "word " * 40))) for i in range(5)]
    rows += [(10, "http://h.example/x", None), (11, None, "plain < text"), (12, "http://one.example/", "")]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Tom & Ann 3\n\nab c d\n\nlong enough text " + " ".join(["word"] * 40)
    assert (got[10], got[11], got[12]) == ("", "plain < text", "")


def test_main_text_keeps_all_regions_of_the_article(spark):
    page = "<body><div id=top>Daily</div><article><h1>Title {0}</h1><section class=lead>Lead {0}</section><div class=text>{1}</div></article><div>Elsewhere</div>"
    rows = [(i, f"http://h.example/{i}", page.format(i, f"long{i} " * 50)) for i in range(4)]
    rows += [(10 + i, f"http://copies.example/{i}", page.format(0, "long " * 50)) for i in range(2)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[2] == "Title 2\n\nLead 2\n\n" + " ".join(["long2"] * 50)
    assert "Title 0\n\nLead 0\n\nlong long" in got[10] and got[10] == got[11]


def test_main_text_survives_names_of_wrappers(spark):
    body = "<div class='entry-header'><h1>Title</h1></div><p>" + "text " * 30
    pages = [
        f"<main class='has-sidebar'>{body}</main>",
        f"<div id='content-sidebar-wrap'>{body}</div>",
        f"<article class='post comments-open'>{body}</article>",
        f"<div class='sidebar-right'><article>{body}</article></div>",
        f"<div class='widget'>{body}</div>",
        f"<article><div class='header'><h1>Title</h1></div><p>{'text ' * 30}</article>",
        f"<form action='/'><article>{body}</article><form>Search here</form></form>",
        f"<form action='/'><div>{body}</div></form><form><div>Sign in</div></form>",
    ]
    beside = "<div class='site-header'>no</div>{}<div class='cookie-banner'>no</div><section id=comments>no</section>"
    rows = [(i, f"http://h{i}.example/", beside.format(p)) for i, p in enumerate(pages)]
    rows.append((9, "http://h9.example/", f"<article>{body}</article><div class='comments-area'><article>{'no ' * 40}</article>{'no ' * 200}</div>"))
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == dict.fromkeys([*range(len(pages)), 9], "Title\n\n" + " ".join(["text"] * 30))


def test_pieces_give_the_best_segmentations_and_restore_the_text(spark):
    pieces = Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))

    def every(text: str, at: int = 0):
        if at == len(text):
            yield 0.0
        for end in range(at + 1, len(text) + 1):
            if pieces.ids.get(text[at:end]):
                yield from (pieces.ids[text[at:end]][1] + s for s in every(text, end))
        if at < len(text) and not pieces.ids.get(text[at]):
            yield from (pieces.unknown + s for s in every(text, at + 1))

    for word in (" thean", " x漢🏴a", "  ab.c"):
        best = sorted(every(word), reverse=True)
        for n in (1, 2, 5):
            assert np.allclose([s for s, _ in pieces.segmentations(word, n)], best[:n])
    texts = ["Hello  world\n\n ▁x 漢字🏴", "", None, "a" * 3000, " lead and trail "]
    rows = encode_documents(spark.createDataFrame(list(enumerate(texts)), DOCS), keep_text=True).collect()
    assert all(r.decoded == (r.text or "") for r in rows)
    assert all(len(r.others) == 1 and r.others[0].score <= r.score and r.others[0].pieces != r.pieces for r in rows if r.text)
    assert all(pieces.decode(r.others[0].pieces) == r.text for r in rows if r.text)
    for text in ("the an the", "some of it"):
        best = sorted((sum(s) for s in itertools.product(*(list(every(" " + w)) for w in text.split()))), reverse=True)
        for n in (1, 2, 7):
            ids, at, scores, further = best_of_texts(Searched(pieces), pa.array(["0", text]), n)
            got = [(scores[1], ids[at[1] :]), *(further[1] if n > 1 else [])]
            assert np.allclose([s for s, _ in got], best[:n]) and len({tuple(ids) for _, ids in got}) == n
            assert all(pieces.decode(ids.tolist()) == text for _, ids in got)


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(1)
    scores, moves, text = rng.random((5, 3)) + 0.1, rng.random((3, 3)) + 0.1, np.array([0, 0, 0, 1, 1])
    want = np.zeros((5, 3))
    for y in itertools.product(range(3), repeat=5):
        p = np.prod(scores[range(5), y]) * moves[y[0], y[1]] * moves[y[1], y[2]] * moves[y[3], y[4]]
        want[range(5), y] += p
    assert np.allclose(forward_backward(scores, moves, text)[0], want / want.sum(axis=1, keepdims=True))


def labelled_texts(n: int, marked: str) -> list[tuple[int, str, int]]:
    """Random sentences, made up for the test; those of label 1 hold a marker word."""
    rng = random.Random(4)
    filler = [f"w{i}" for i in range(60)]
    return [(i, " ".join([*rng.choices(filler, k=40), marked if i % 2 else "plain"]), i % 2) for i in range(n)]


def test_classifiers_learn_and_take_odd_rows(spark):
    rows = labelled_texts(300, "GRR!! GRR!! GRR!!")
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(1000, None), (1001, ""), (None, "w1")], DOCS)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3] + [(None, 1), (5, None)], "doc_id long, label int")
    for scored in (score_toxicity(docs, fit_toxicity(docs, labels)), score_quality(docs, labels)):
        got = {r.doc_id: r.score for r in scored.collect()}
        assert len(got) == 303 and all(0 <= s <= 1 for s in got.values())
        assert np.mean([(got[i] > 0.5) == bool(y) for i, _, y in rows if i % 3 == 0]) > 0.95
    none = labels.where("false")
    assert score_quality(docs, none).count() == score_toxicity(docs, fit_toxicity(docs, none)).count() == 303


def test_language_of_odd_rows(spark):
    rng = random.Random(2)
    languages = {"aa": "the of and with that".split(), "bb": "der und nicht eine für".split()}
    rows = [(i, " ".join(rng.choices(languages[k], k=30)), k) for i in range(40) for k in [("aa", "bb")[i % 2]]]
    model = fit_languages(spark.createDataFrame([*rows, (90, None, "aa"), (91, "x", None)], DOCS + ", lang string"))
    asked = spark.createDataFrame([(1, "that and the"), (2, "nicht für und"), (3, None), (4, ""), (5, "12 !")], DOCS)
    assert {r.doc_id: r.lang_pred for r in detect_languages(asked, model).collect()} == {1: "aa", 2: "bb", 3: "und", 4: "und", 5: "und"}


def test_leaks_are_found_and_clean_texts_left(spark):
    assert common_subsequence([1, 2, 3, 4], [9, 1, 3, 9, 4]) == 3
    rng = random.Random(3)
    words = [f"w{i}x" for i in range(3000)]
    items = [(k, " ".join(rng.choices(words, k=30))) for k in range(10)]
    docs = [(i, " ".join(rng.choices(words, k=200))) for i in range(60)]
    docs += [(100 + k, f"{docs[k][1]} {t} {docs[k + 1][1]}") for k, t in items]
    light = items[0][1].split()
    light[5] = light[20] = "other"
    docs += [(200, f"{docs[3][1]} {' '.join(light)}"), (201, None), (202, "")]
    found = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame([*items, (50, None), (51, "")], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(100 + k, k) for k, _ in items} | {(200, 0)}


def test_leaks_of_any_length_are_found(spark):
    rng = random.Random(5)
    words = [f"w{i}x" for i in range(3000)]
    sizes = [1, 3, 5, 6, 8, 11, 12, 16, 40, 64, 65, 110, 150, 200, 500]
    items = [(k, " ".join(rng.sample(words, k=sizes[k // 8]))) for k in range(8 * len(sizes))]
    around = " ".join(t for _, t in items).split()  # the words around the copies are benchmark words too
    docs = [(k, " ".join([*rng.choices(around, k=rng.randrange(90, 130)), t, *rng.choices(around, k=100)])) for k, t in items]
    found = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")).where("item_id = doc_id")
    missing = {k for k, _ in items} - {r.doc_id for r in found.collect()}
    assert not missing, [sizes[k // 8] for k in sorted(missing)]


def test_pipeline_keeps_the_second_segmentation(spark):
    docs = spark.createDataFrame([(1, "Hello world"), (2, "some of it")], DOCS)
    rows = corpus_pipeline.encode(spark, docs, "").collect()
    assert all(r.n_pieces == len(r.pieces) and len(r.others) == 1 and r.others[0].score <= r.score for r in rows)
