"""scoreline: change-data-capture and leaderboard analytics on Apache Spark.

The package turns a quiz platform's data into ranked leaderboards:

* ``plans``      - DataFrame functions for the score views (best attempt, round
                   score, user and group leaderboards) and their reshapes.
* ``operators``  - generic building blocks: skew-safe competition rank,
                   latest-row-per-key reduction, keyed merge, constraint report.
* ``functions``  - column expressions: value coercion, change-envelope parsing,
                   fixed-point sums, cache keys.
* ``sources``    - readers for the relational tables, broker dumps and seed
                   documents.
* ``sinks``      - idempotent writers: keyed bucketed tables, partitioned
                   history, serving namespaces, notices.
* ``streaming``  - Structured Streaming jobs: change ingest, score refresh and
                   cache refresh.
* ``jobs``       - runnable entry points taking ``(spark, base_dir)``.
"""

__version__ = "0.1.0"
