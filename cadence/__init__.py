"""cadence: a Spark-native toolkit for content-based track recommendation.

It ingests chart and lookup payloads, cleans and explores a track catalogue,
engineers tabular and text features, trains a multi-label network with
data-parallel Spark jobs, ranks similar tracks, scores recommendation quality
and monitors serving traffic for anomalies, drift and alert conditions.

Sub-packages:

- ``functions``: reusable column expressions (list parsing, numeric coercion,
  hashing, tokenization, JSON schemas).
- ``sources``: declared-schema readers and writers for the input tables and
  the stores the jobs maintain.
- ``operators``: DataFrame-to-DataFrame building blocks and fitted encoders.
- ``plans``: the end-to-end jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming forms of the monitoring jobs.
"""

__version__ = "0.1.0"
