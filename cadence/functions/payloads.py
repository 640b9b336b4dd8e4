"""Declared JSON schemas of the request, response and API payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INSTANCE = ("struct<track_id: string, name: string, artist: string, playcount: string, "
            "tags: array<string>>")
REQUEST = f"struct<instances: array<{INSTANCE}>>"
REQUEST_KEYS = "struct<instances: array<map<string, string>>>"
RESPONSE = "struct<predictions: array<struct<track: string, score: double>>>"
CHART_PAGE = ("struct<tracks: struct<track: array<struct<name: string, artist: struct<name: string>, "
              "album: struct<title: string>, playcount: string, `@attr`: struct<rank: string>>>, "
              "`@attr`: struct<page: string, perPage: string, totalPages: string>>>")
TOP_TAGS = "struct<toptags: struct<tag: array<struct<name: string>>>, error: string>"
SIMILAR = "struct<similartracks: struct<track: array<struct<name: string>>>, error: string>"
STATISTICS = ("struct<num_examples: bigint, features: array<struct<name: string, type: string, "
              "count: bigint, missing: bigint, mean: double, std_dev: double, min: double, max: double>>>")
ANOMALIES = "array<struct<feature: string, kind: string, severity: string>>"


def is_json(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.try_parse_json(c).isNotNull()


def has_key(c, key: str) -> Column:
    """The text is a JSON object holding ``key`` (whatever its value)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.map_contains_key(F.from_json(c, "map<string, string>"), F.lit(key)),
                      F.lit(False))


def json_type(c, path: str) -> Column:
    """The JSON type name at ``path`` ('BIGINT', 'STRING', 'VOID' for null...), or null if absent."""
    c = F.col(c) if isinstance(c, str) else c
    return F.schema_of_variant(F.try_variant_get(F.try_parse_json(c), path, "variant"))
