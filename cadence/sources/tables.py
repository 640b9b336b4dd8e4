"""Declared schemas of the input tables and a reader that enforces them.

Every table is read with its schema declared up front, so no job pays for
inference and a drifting file fails loudly instead of changing types.
Projection and filters applied afterwards reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampType()
_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "catalogue": _schema(("track_id", _L), ("name", _S), ("artist", _S), ("album", _S),
                         ("playcount", _S), ("tags", _S), ("similar_tracks", _S),
                         ("ingested_at", _TS)),
    "chart_pages": _schema(("page_id", _L), ("crawl_id", _S), ("page", _I),
                           ("fetched_at", _TS), ("http_status", _I), ("body", _S)),
    "detail_responses": _schema(("call_id", _L), ("artist", _S), ("track", _S), ("method", _S),
                                ("fetched_at", _TS), ("http_status", _I), ("body", _S)),
    "request_log": _schema(("request_id", _L), ("model", _S), ("ts", _TS), ("logged_at", _TS),
                           ("track_id", _L), ("request", _S), ("response", _S),
                           ("latency_ms", _D)),
    "metric_points": _schema(("model", _S), ("metric", _S), ("ts", _TS), ("value", _D),
                             ("ingested_at", _TS)),
    "traffic_shares": _schema(("endpoint", _S), ("ts", _TS), ("model", _S), ("percent", _I)),
    "build_events": _schema(("event_id", _L), ("message_id", _S), ("trigger", _S),
                            ("published_at", _TS), ("data", _S)),
    "stat_snapshots": _schema(("snapshot_id", _L), ("model", _S), ("data_type", _S),
                              ("schema_version", _S), ("ts", _TS), ("statistics", _S),
                              ("anomalies", _S)),
    "tuning_trials": _schema(("trial_id", _L), ("experiment", _S), ("status", _S),
                             ("started_at", _TS), ("finished_at", _TS), ("hidden_layers", _I),
                             ("neurons", _I), ("learning_rate", _D), ("batch_size", _I),
                             ("dropout_rate", _D), ("embedding_dim", _I), ("val_loss", _D),
                             ("val_cosine", _D)),
    "test_scores": _schema(("run_id", _S), ("track_id", _L),
                           ("truth", T.ArrayType(_I)), ("scores", T.ArrayType(T.FloatType()))),
    "play_outcomes": _schema(("outcome_id", _L), ("request_id", _L), ("rank", _I), ("outcome", _S),
                             ("ts", _TS), ("logged_at", _TS)),
    "label_popularity": _schema(("run_id", _S), ("label", _I), ("popularity", _D)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
