"""Track files in CSV form."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cadence.functions.lists import parse_list
from cadence.functions.numeric import parse_number

log = logging.getLogger(__name__)

#: UTF-8 with a header; quotes inside quoted fields are doubled, and an empty field is null.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "", "encoding": "UTF-8",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
FIELDS = "track_id long, name string, artist string, album string, playcount string, tags string, similar_tracks string"


def read_catalogue_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed catalogue rows of the track files under ``path``; text comes back character by character.

    Fields may hold line breaks, so a file is read by one task: split large exports into several files.
    The numbers of rows and columns are logged.
    """
    raw = spark.read.schema(FIELDS).options(**CSV_FORMAT, multiLine=True, enforceSchema=False, mode="FAILFAST").csv(path)
    rows = raw.select("track_id", "name", "artist", "album", parse_number("playcount").alias("playcount"),
                      parse_list("tags").alias("tags"), parse_list("similar_tracks").alias("similar_tracks"))
    log.info("read_catalogue_csv: %d rows, %d columns from %s", raw.count(), len(rows.columns), path)
    return rows
