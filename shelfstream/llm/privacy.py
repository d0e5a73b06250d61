"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Everything is a column expression, so the work stays inside Spark's own engine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds and their patterns.  Quantifiers are possessive where nothing can follow, and a match
#: begins where a run of its first characters does, so that no text takes quadratic time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
NATIONAL_PHONE = r"(?<![0-9+A-Za-z.-])\(?0?[1-9][0-9]{1,3}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9A-Za-z.-]|\x20[0-9])"

#: Words that, shortly before a span, make it likelier that the span is what it looks like.
CONTEXT = {
    "iban": r"(?i)\b(iban|account|konto|compte|cuenta|bank|banque|banco)\b",
    "national_phone": r"(?i)\b(phone|tel|telephone|call|mobile|fax|telefon|anruf|téléphone|appelez|teléfono|llame)\b",
}
CONTEXT_CHARS = 40
REPORTED_SCORE = 0.5
_STEP = 64


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    needs: str  # every match holds this character or pattern; texts without it are skipped
    base: bool


KINDS = (
    Kind("email", EMAIL, "@", True),
    Kind("ip", IP, "[0-9]\\.[0-9]", True),
    Kind("card", CARD, "[0-9][\\x20-]?[0-9]", True),
    Kind("phone", PHONE, "\\+[0-9]", True),
    Kind("iban", IBAN, "[A-Z]{2}[0-9]{2}", False),
    Kind("national_phone", NATIONAL_PHONE, "[0-9][)]?[\\x20.-][0-9]{3}", False),
)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def worth(i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return d - F.when(d > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda a, i: a + worth(i)) % 10 == 0


def mod97(code: Column) -> Column:
    """Whether an account number of letters and digits leaves 1 when divided by 97, its first four characters moved to the end."""
    turned = F.concat(F.substring(code, F.lit(5), F.length(code)), F.substring(code, 1, 4))

    def add(a: Column, i: Column) -> Column:
        c = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(c < 58, a * 10 + c - 48).otherwise(a * 100 + c - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


def _confirmed(kind: str, found: Column, before: Column) -> Column:
    """The score of a proposed span: a failed check gives 0, context words add to a weak pattern."""
    n = F.length(_digits(found))
    if kind == "ip":

        def part(p: Column) -> Column:
            return F.length(F.ltrim(p, F.lit("0"))) <= F.when(F.ltrim(p, F.lit("0")) <= "255", 3).otherwise(2)

        checks = F.forall(F.split(found, "\\."), part)
    elif kind == "card":
        checks = F.when(n.between(13, 19), luhn(_digits(found))).otherwise(False)
    elif kind == "phone":
        checks = n.between(9, 15)
    elif kind == "iban":
        code = F.replace(found, F.lit(" "), F.lit(""))
        checks = F.when(F.length(code).between(15, 34), mod97(code)).otherwise(False)
    elif kind == "national_phone":
        checks = n.between(9, 12)
    else:
        checks = F.lit(True)
    start = {"iban": 0.6, "national_phone": 0.2}.get(kind, 1.0)
    score = F.lit(start)
    if kind in CONTEXT:
        score = score + F.when(F.right(before, F.lit(CONTEXT_CHARS)).rlike(CONTEXT[kind]), 0.4).otherwise(0.0)
    return F.when(checks, score).otherwise(0.0)


def _starts(steps: Column) -> Column:
    """Running totals before each element, in two levels so that long arrays stay cheap."""
    total = lambda part: F.aggregate(part, F.lit(0).cast("long"), lambda a, v: a + v)
    blocks = F.when(F.size(steps) > 0, F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / _STEP).cast("int"))).otherwise(F.array().cast("array<int>"))
    cut = F.transform(blocks, lambda b: F.slice(steps, b * _STEP + 1, F.lit(_STEP)))
    sums = F.transform(cut, total)
    inner = lambda part, base: F.transform(part, lambda _, k: base + total(F.slice(part, F.lit(1), k)))
    return F.flatten(F.transform(cut, lambda part, b: inner(part, total(F.slice(sums, F.lit(1), b)))))


def _proposed(df: DataFrame, kind: Kind, text: str) -> DataFrame:
    """Adds the matches of a kind, the texts between them, and the score of each match."""
    found, gaps = f"_{kind.name}_found", f"_{kind.name}_gaps"
    none = F.array().cast("array<string>")
    has = F.col(text).contains(kind.needs) if kind.needs == "@" else F.col(text).rlike(kind.needs)
    df = df.withColumn(found, F.when(has, F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))).otherwise(none))
    df = df.withColumn(gaps, F.when(F.size(found) > 0, F.split(text, kind.pattern, -1)).otherwise(none))
    return df.withColumn(f"_{kind.name}_score", F.transform(found, lambda m, i: _confirmed(kind.name, m, F.get(F.col(gaps), i))))


def personal_spans(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with one column per kind: an array of ``start``, ``end`` (code points, end exclusive) and ``score``.

    Spans of one kind never overlap and come in order.  A null text has none.
    """
    names = documents.columns
    df = documents.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    for kind in KINDS:
        df = _proposed(df, kind, "_text")
        found, gaps, score = (F.col(f"_{kind.name}_{x}") for x in ("found", "gaps", "score"))
        df = df.withColumn(f"_{kind.name}_steps", F.transform(found, lambda m, i: (F.length(F.get(gaps, i)) + F.length(m)).cast("long")))
        df = df.withColumn(f"_{kind.name}_at", _starts(F.col(f"_{kind.name}_steps")))
        at = F.col(f"_{kind.name}_at")
        spans = F.transform(
            found,
            lambda m, i: F.struct(
                (F.get(at, i) + F.length(F.get(gaps, i))).alias("start"), (F.get(at, i) + F.length(F.get(gaps, i)) + F.length(m)).alias("end"), F.get(score, i).alias("score")
            ),
        )
        df = df.withColumn(f"{kind.name}_spans", F.filter(spans, lambda s: s["score"] >= REPORTED_SCORE))
    return df.select(*names, *(f"{k.name}_spans" for k in KINDS))


def span_list(base_only: bool) -> Column:
    """All spans as ``kind:start:end``, comma-joined, by kind and then by start."""
    parts = [F.transform(f"{k.name}_spans", lambda s: F.concat_ws(":", F.lit(k.name), s["start"], s["end"])) for k in KINDS if k.base or not base_only]
    return F.array_join(F.concat(*parts), ",")


def mask_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with every confirmed span of ``text`` replaced by its kind in angle brackets; a null text stays null."""
    names, df = documents.columns, documents
    for kind in KINDS:
        df = _proposed(df, kind, text)
        found, gaps, score = (F.col(f"_{kind.name}_{x}") for x in ("found", "gaps", "score"))
        shown = F.transform(found, lambda m, i: F.when(F.get(score, i) >= REPORTED_SCORE, F.lit(f"<{kind.name}>")).otherwise(m))
        masked = F.array_join(F.zip_with(gaps, shown, lambda g, m: F.concat(g, F.coalesce(m, F.lit("")))), "")
        df = df.withColumn(text, F.when(F.size(found) > 0, masked).otherwise(F.col(text))).select(*names)
    return df
