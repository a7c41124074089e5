"""tripflow: a Spark-native batch pipeline for taxi trip records.

Monthly raw trip files land in a lake, are cleaned (invalid trips dropped,
a duration derived), rolled up into hourly metrics per pickup zone, and
loaded into a warehouse table where any month can be replaced or backfilled.
Dashboard, data-quality, graph, model and streaming jobs sit on the same
DataFrame building blocks.

Layout:

* ``functions``  - column expressions (time keys, cents arithmetic).
* ``operators``  - DataFrame -> DataFrame transforms (clean, roll up, ...).
* ``sources``    - reading and writing the lake, the warehouse and listings.
* ``plans``      - jobs of ``(spark, tables_dir, ...)`` that compose the above.
* ``streaming``  - Structured Streaming versions of the pipeline.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
