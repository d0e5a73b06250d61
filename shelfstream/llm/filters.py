"""A bitmap of ids that keeps rows without a partner out of a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25  # at most BITS / 64 rows are broadcast, whatever the number of ids


def mark_members(df: DataFrame, ids: DataFrame, key: str, flag: str) -> DataFrame:
    """``df`` with a boolean ``flag``: false only where ``key`` is surely not in ``ids`` (one column), so never for a member."""
    spot = F.pmod(F.xxhash64(F.col(key)), F.lit(BITS))
    used = ids.toDF("_id").select(F.pmod(F.xxhash64("_id"), F.lit(BITS)).alias("_h"))
    words = used.groupBy(F.shiftright("_h", 6).alias("_word")).agg(F.expr("bit_or(shiftleft(1L, cast(_h % 64 as int)))").alias("_bits"))
    marked = df.join(F.broadcast(words), F.shiftright(spot, 6) == words["_word"], "left")
    bit = F.call_function("shiftright", words["_bits"], F.pmod(spot, F.lit(64)).cast("int")).bitwiseAND(F.lit(1)) == 1
    return marked.select(*(df[c] for c in df.columns), F.coalesce(bit, F.lit(False)).alias(flag))


def without(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is not in ``ids`` (one column); rows with a null key stay.

    Only rows that may have a partner are shuffled.
    """
    new = "new_" + "".join(df.columns)  # longer than the name of any column, so it is none of them
    marked = mark_members(df, ids, key, new)
    rest = marked.where(F.col(f"`{new}`")).drop(new)
    gone = ids.toDF(new)
    return marked.where(~F.col(f"`{new}`")).drop(new).union(rest.join(gone, rest[key] == gone[new], "left_anti"))
