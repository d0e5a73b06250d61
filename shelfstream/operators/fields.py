"""Which fields captured listing entries have, and of which JSON types."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.schemas import RAW_COLUMNS

#: The fields of an entry that the load reads, and what it reads inside them.
ENTRY_FIELDS = [c for c in RAW_COLUMNS if c not in ("snapshot_date", "shop_name")]
INNER_FIELDS = ["item_rating.rating_star", "item_rating.rating_count", "item_rating.rating_count[]"]
MISSING = "missing"
JSON_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal"}
# Only the way a number is written matters, so its value is not computed.
DECODER = json.JSONDecoder(strict=False, parse_int=lambda _: 0, parse_float=lambda _: 0.0)


def entry_fields(entry) -> set[tuple[str, str]]:
    """Path and JSON type of every value inside an entry; the read fields that it lacks have the type 'missing'."""
    found, open_values = set(), [("", entry)]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{name}" if path else name, v) for name, v in value.items()]
        else:
            inner = [(f"{path}[]", v) for v in value] if isinstance(value, list) else []
        found.update((p, JSON_TYPES[type(v)]) for p, v in inner)
        open_values += inner
    names = entry if isinstance(entry, dict) else {}
    return found | {(c, MISSING) for c in ENTRY_FIELDS if c not in names}


def listing_entries(body: str) -> list:
    """The elements of ``data.items`` in a readable response."""
    response, _ = DECODER.raw_decode(body.lstrip())
    data = response.get("data") if isinstance(response, dict) else None
    items = data.get("items") if isinstance(data, dict) else None
    return items if isinstance(items, list) else []


def _count_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = Counter(
            (day, *field) for day, body in zip(batch["snapshot_date"], batch["body"]) for entry in listing_entries(body) for field in entry_fields(entry)
        )
        yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["snapshot_date", "path", "json_type", "entries"])


def captured_fields(bodies: DataFrame) -> DataFrame:
    """Per day, path and JSON type: the entries with such a value there, and whether the load reads it.

    ``bodies`` are readable responses.  Names are joined by dots, ``[]`` stands for the elements of a
    list.  Each batch of responses is counted before anything is shuffled.
    """
    counted = bodies.select("snapshot_date", "body").mapInPandas(_count_fields, "snapshot_date date, path string, json_type string, entries bigint")
    return counted.groupBy("snapshot_date", "path", "json_type").agg(F.sum("entries").alias("entries")).withColumn(
        "expected", F.col("path").isin(ENTRY_FIELDS + INNER_FIELDS)
    )
