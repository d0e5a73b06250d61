"""shelfstream: daily marketplace catalogue snapshots turned into sales figures on Spark.

The package is a set of DataFrame-in, DataFrame-out operators plus a few jobs that
write tables:

* ``sources``   - readers and writers for the project's tables, staged JSON files,
                  captured API pages and report files.
* ``functions`` - column expressions (price scaling, paid share, local dates,
                  rating slots, surrogate keys, calendar attributes, coverage text).
* ``operators`` - cleaning, normalisation, completeness checks, type-2 history,
                  sales inference, star-schema dimensions and analytic reports.
* ``plans``     - named queries over a data folder and the storage jobs
                  (daily load, mart build, replay, rerun).
* ``streaming`` - Structured Streaming versions of the ingest, counting and
                  gate jobs.
"""

__all__ = ["session"]
