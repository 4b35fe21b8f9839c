"""Landmark tables as CSV files with a header line, for exchange with other tools.

Any of the landmark layouts can be written and loaded: raw samples, the external
two-hand layout, and the kinematic and angles-only feature tables.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signlake.functions.landmarks import nan_to_null

TEXT_COLUMNS = {"label", "source", "user_id", "target"}
ID_COLUMNS = {"sample_id", "uses_two_hands"}

# Quotes are doubled inside quoted text, and white space is part of the text.
FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
          "ignoreTrailingWhiteSpace": False, "nullValue": "", "emptyValue": ""}

# Text may hold line breaks, so a file can't be split when it is read; this keeps files small.
ROWS_PER_FILE = 50_000


def write_landmark_csv(table: DataFrame, path: str) -> None:
    """Write a landmark table with flat columns as a new folder of CSV files."""
    table.write.options(**FORMAT, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_landmark_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load landmark CSV files by the column names in their header.

    Names, not positions, decide what a column is: text, id or coordinate. So the
    files of a folder may have their columns in any order; a column that a file
    lacks is null in its rows. Empty text, null and NaN all load as null. A missing
    path is an error."""
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start",
                                         F.monotonically_increasing_id().alias("line"))
    headers = lines.groupBy("file_path").agg(F.min_by("value", F.struct("file_block_start", "line")).alias("header"))
    alike = headers.groupBy("header").agg(F.sort_array(F.collect_list("file_path")).alias("files")).orderBy("files")
    parts = [spark.read.options(**FORMAT, multiLine=True, enforceSchema=False).csv([unquote(file) for file in row.files])
             for row in alike.collect()]  # one row for each order of columns
    raw = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return raw.select(*[
        F.col(c) if c in TEXT_COLUMNS else F.col(c).cast("long") if c in ID_COLUMNS else nan_to_null(F.col(c)).alias(c)
        for c in raw.columns])
