"""Every query with a plain-SQL definition returns the same rows as DuckDB running that SQL."""

import os

import pytest

from frames import diff_summary, duck_connection, duck_rows, spark_rows
from shelfstream.plans import queries
from shelfstream.plans.reference_sql import BY_QUERY


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_reference_sql(spark, folder, name):
    df = getattr(queries, name)(spark, folder)
    got = spark_rows(df)
    want = duck_rows(duck_connection(folder), BY_QUERY[name], df.columns)
    assert got == want, diff_summary(got, want)


@pytest.mark.parametrize(
    "name", ["normalize_listings", "quarantine_bad_rows", "late_staged_files", "backfill_history"]
)
def test_results_do_not_depend_on_session_settings(spark, small_dir, name):
    """Dates are shop-local by arithmetic and arrays are guarded, so ANSI mode and the session zone do not matter."""
    saved = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")}
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = getattr(queries, name)(spark, small_dir)
        got = spark_rows(df)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert got == duck_rows(duck_connection(small_dir), BY_QUERY[name], df.columns)
