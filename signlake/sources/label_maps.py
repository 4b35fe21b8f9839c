"""Stored label maps: JSON objects from phrase to integer class id.

A map's body is parsed with ``from_json`` into ``map<string,int>``; a body
that is not such an object (truncated, non-integer ids) parses to null and is
rejected as a whole. The parsed lookup table is small (one row per class of
each vocabulary), so joins against it broadcast it after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signlake.sources.tables import read_table

# A whole JSON object of phrases and integers, with nothing after it.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_ENTRY = rf"\s*{_STRING}\s*:\s*-?\d+\s*"
OBJECT_OF_INTEGERS = rf"(?s)^\s*\{{(?:\s*|{_ENTRY}(?:,{_ENTRY})*+)\}}\s*$"


def _parsed(maps: DataFrame) -> DataFrame:
    return maps.select(
        "map_name",
        F.when(F.col("body").rlike(OBJECT_OF_INTEGERS), F.from_json(F.trim(F.col("body")), "map<string,int>")).alias("m"))


def load_label_map(maps: DataFrame) -> DataFrame:
    """(map_name, body) rows -> one (map_name, label, label_id) row per phrase."""
    return _parsed(maps).where(F.col("m").isNotNull()).select(
        "map_name", F.explode("m").alias("label", "label_id"))


def rejected_label_maps(maps: DataFrame) -> DataFrame:
    """Names of maps whose body is not a JSON object of phrase -> integer."""
    return _parsed(maps).where(F.col("m").isNull()).select("map_name")


def label_lookup(maps: DataFrame) -> DataFrame:
    """(vocab, label_idx, label): index -> label per vocabulary.

    Should a map repeat an id, the smallest phrase wins, so the lookup has at
    most one label per index.
    """
    return (load_label_map(maps).groupBy("map_name", "label_id").agg(F.min("label").alias("label"))
            .select(F.col("map_name").alias("vocab"), F.col("label_id").alias("label_idx"), "label"))


def read_label_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_lookup(read_table(spark, data_dir, "label_maps"))


def read_label_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_label_map(read_table(spark, data_dir, "label_maps"))
