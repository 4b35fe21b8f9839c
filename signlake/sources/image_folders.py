"""List the files of an image folder tree without reading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def qualified(spark: SparkSession, folder: str) -> str:
    """The folder as Spark writes it in file paths, with the store that it lies in."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def list_image_folder(spark: SparkSession, folder: str) -> DataFrame:
    """path, modified and length of the files below ``folder``, in any store.

    Contents are not read. Spark passes over empty files and those whose names
    start with a dot or an underscore."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return files.select("path", F.col("modificationTime").alias("modified"), "length")
