"""Main text of web pages by equivalence-class template deduction.

Pages of one host share a template.  Structural elements with the same occurrence vector over
the host's pages form an equivalence class; the class of the page body is the template, and its
elements nest into regions.  Text outside the article's slot belongs to the template, so it is
the same on every page: the slot is the deepest region that leaves out only such text, and is
then cut into blocks.  Occurrence vectors and the text around a region are compared by
commutative hashes that Spark combines, so a host may have any number of pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([A-Za-z][^\s/>]*+)((?:"[^"]*+"|'[^']*+'|[^"'>])*+)/?>|<(/?)([A-Za-z][^\s/>]*+)([^>]*+)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*.?true""", re.I)
#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
#: Elements that never belong to an article.
ASIDE = {"nav", "footer", "aside", "button", "select", "head", "svg", "dialog", "menu"} | RAW
#: Words that mark a part beside the article where a whole class, id or role consists of them and of ``NEUTRAL`` ones.
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer header masthead menu "
    "modal nav navbar navigation newsletter notice outbrain pagination popup promo promos promotion promoted related respond share sharing sidebar social sponsor sponsored "
    "sponsors subscribe toolbar widget".split()
)
NEUTRAL = set(
    "area bar block bottom box button buttons center container desktop form global icons inner item items left link links list main mobile module outer panel posts primary right "
    "secondary section signup site slot sticky stories top unit wrap wrapper".split()
)
#: Elements that structure a page; only these make up a template.
REGIONS = {"html", "body", "div", "main", "article", "section", "header", "center", "form", "table", "tbody", "tr", "td"}
#: Elements that begin and end a block of text.
BLOCKS = REGIONS | ASIDE | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "blockquote", "pre", "figure", "figcaption", "hr", "address", "thead", "tfoot", "th", "caption", "details", "summary", "fieldset", "legend"}
EMPTY = {"br", "hr", "img", "input", "meta", "link", "col", "area", "base", "embed", "source", "track", "wbr"}
LEAST_SHARE = 0.6
_HASH = (1 << 62) - 1


def names_aside(names: str, in_article: bool) -> bool:
    """Whether a class, id or role names a part beside the article; within an article, a header is the article's own."""
    for name in names.lower().split():
        words = {w for w in re.split(r"[_-]+", name) if w and not w.isdigit()}
        marks = words & ASIDE_WORDS
        if marks and words <= ASIDE_WORDS | NEUTRAL and not (in_article and marks == {"header"}):
            return True
    return False


def _sums(regions: list[tuple[int, int, int]], own: list[int]) -> list[int]:
    """Totals of every region and all regions inside it."""
    for r in range(len(regions) - 1, 0, -1):
        own[regions[r][2]] += own[r]
    return own


def _without_named(regions: list[tuple[int, int, int]], blocks: list[tuple[int, str]], named: set[int], articles: list[int]) -> list[tuple[int, str]]:
    """The blocks outside forms and regions that only their name marks as beside the article.

    A region that holds most of the article's text stays whatever its name.  The article is the
    largest element of that kind, or the whole page if there is none.
    """
    own = [0] * len(regions)
    for r, text in blocks:
        own[r] += len(text)
    size = _sums(regions, own)
    article = max(articles, key=size.__getitem__, default=0)
    around, at = set(), article
    while at >= 0:
        around.add(at)
        at = regions[at][2]
    within, gone = [False] * len(regions), [False] * len(regions)
    for r, (_, _, parent) in enumerate(regions):
        within[r] = r == article or r > 0 and within[parent]
        most = r in around or within[r] and 2 * size[r] > size[article]
        gone[r] = r > 0 and gone[parent] or r in named and not most
    return [b for b in blocks if not gone[b[0]]]


def regions_and_blocks(page: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, str]]]:
    """The structural regions of a page as (path hash, depth, parent), and its text blocks with the region each is in.

    Parts beside the article are left out.  Unclosed and stray tags are tolerated.
    """
    regions, blocks, part = [(0, 0, -1)], [], []
    stack: list[tuple[str, int, bool]] = []  # tag, region, aside
    region, aside, at, raw = 0, False, 0, ""
    named: set[int] = set()
    articles: dict[str, list[int]] = {"article": [], "main": []}

    def end_block() -> None:
        text = " ".join(html.unescape("".join(part)).split()) if part else ""
        part.clear()
        if text:
            blocks.append((region, text))

    for m in _TOKEN.finditer(page):
        if m.start() > at and not aside and not raw:
            part.append(page[at : m.start()])
        at = m.end()
        tag = (m[2] or m[5] or "").lower()
        closing = m[1] or m[4]
        if raw:
            if closing and tag == raw:
                raw = ""
            continue
        if not tag:
            continue
        if tag in BLOCKS:
            end_block()
        elif tag == "br":
            part.append(" ")
        if closing:
            if tag in REGIONS or tag in ASIDE:
                for k in range(len(stack) - 1, -1, -1):
                    if stack[k][0] == tag:
                        del stack[k:]
                        region, aside = stack[-1][1:] if stack else (0, False)
                        break
        elif tag in RAW:
            raw = tag
        elif tag in REGIONS or tag in ASIDE:
            attributes = m[3] or m[6] or ""
            names = " ".join(x for found in _NAMES.findall(attributes) for x in found if x)
            in_article = any(s[0] == "article" for s in stack)
            beside = tag in ASIDE or tag == "header" and not in_article
            aside = aside or tag not in ("html", "body") and (beside or bool(_HIDDEN.search(attributes)))
            if tag in REGIONS and not aside:
                path = xxhash.xxh64_intdigest(f"{regions[region][0]}>{tag}.{names}") >> 2
                regions.append((path, regions[region][1] + 1, region))
                region = len(regions) - 1
                if tag in articles:
                    articles[tag].append(region)
                # A form is beside the article unless it wraps most of it, as some frameworks do with whole pages.
                if tag == "form" or names and tag not in ("html", "body") and names_aside(names, in_article):
                    named.add(region)
            stack.append((tag, region, aside))
    if not raw and not aside:
        part.append(page[at:])
    end_block()
    return regions, _without_named(regions, blocks, named, articles["article"] or articles["main"]) if named else blocks


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        rows = []
        for host, page_id, page in zip(b.column("host").to_pylist(), b.column("spot").to_pylist(), b.column("html").to_pylist(), strict=True):
            regions, blocks = regions_and_blocks(page or "")
            sizes, hashes = [0] * len(regions), [0] * len(regions)
            for r, text in blocks:
                sizes[r] += len(text)
                hashes[r] += xxhash.xxh64_intdigest(text)
            seen: dict[int, list[int]] = {}
            for (path, depth, _), size, inside in zip(regions, _sums(regions, sizes), _sums(regions, hashes), strict=True):
                got = seen.setdefault(path, [depth, 0, 0, 0])
                got[1] += 1
                got[2] += size
                got[3] += inside
            whole = hashes[0]
            rows += [(host, path, depth, count * page_id, size, (whole - inside if path else whole) & _HASH) for path, (depth, count, size, inside) in seen.items()]
        names = ["host", "path", "depth", "vector", "size", "rest"]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)] if rows else [pa.array([], t) for t in (pa.string(), *[pa.int64()] * 5)], names)


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        texts = []
        for page, slot in zip(b.column("html").to_pylist(), b.column("slot").to_pylist(), strict=True):
            regions, blocks = regions_and_blocks(page or "")
            inside = [slot is None]
            for path, _, parent in regions[1:]:
                inside.append(inside[parent] or path == slot)
            if not any(inside):  # the page does not follow the template
                inside = [True] * len(regions)
            texts.append("\n\n".join(text for r, text in blocks if inside[r]))
        yield pa.RecordBatch.from_arrays([b.column("page_id"), b.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Blocks are joined by an empty line.  A null or empty page has an empty text.  Pages without
    a host share one template; a page that does not follow its host's template is taken whole,
    without the parts beside the article.  Repeated rows are extracted each.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    spot = F.shiftrightunsigned(F.xxhash64("page_id", "url"), 24).alias("spot")
    found = rows.where("html != ''").select("host", spot, "html").mapInArrow(_occurrences, "host string, path long, depth long, vector long, size long, rest long")
    classes = found.groupBy("host", "path").agg(
        F.sum("vector").alias("vector"), F.sum("size").alias("size"), F.max("depth").alias("depth"), F.min("rest").alias("low"), F.max("rest").alias("high")
    )
    root = classes.where("path = 0").select("host", F.col("vector").alias("every"), F.col("size").alias("whole"), (F.col("low") != F.col("high")).alias("varied"))
    same_rest = (F.col("low") == F.col("high")) & (F.col("varied") | (F.col("high") == 0))
    template = classes.join(root, "host").where((F.col("vector") == F.col("every")) & (F.col("size") >= LEAST_SHARE * F.col("whole")) & same_rest & (F.col("path") != 0))
    slots = template.groupBy("host").agg(F.max(F.struct("depth", "path"))["path"].alias("slot"))
    return rows.join(slots, "host", "left").select("page_id", "url", "html", "slot").mapInArrow(_slots, "page_id long, url string, text string")
