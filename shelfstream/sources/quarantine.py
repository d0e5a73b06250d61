"""Staged rows split into those that a load may take and those set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.functions import SHOP_UTC_OFFSET_HOURS
from shelfstream.operators.quality import flag_bad_rows


def quarantine(rows: DataFrame, registry: DataFrame, folder: str, utc_offset_hours: float = SHOP_UTC_OFFSET_HOURS) -> tuple[DataFrame, DataFrame]:
    """Write the rows below a new ``folder`` in one pass; returns those set aside, with their ``reasons``, and those that pass, as a load takes them."""
    flagged = flag_bad_rows(rows, registry, utc_offset_hours).withColumn("passed", F.size("reasons") == 0)
    flagged.write.partitionBy("passed").parquet(folder)
    stored = rows.sparkSession.read.schema(flagged.schema).parquet(folder)
    return stored.where("not passed").drop("passed"), stored.where("passed").select(rows.columns)
