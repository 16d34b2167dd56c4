"""Readers for landed files: activity-log files and song files.

Landed folders are read recursively (song files sit three folders deep, log
files under year and month folders); folder names add no columns.

* Log files hold one JSON object per line. :func:`read_log_lines` gives one row
  per line with the file's path and the 1-based line number, which the
  quarantine and lateness reports need. Large files are split among tasks.
* Song files hold one JSON object each, compact or spread over lines.
  :func:`read_song_files` gives one row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.operators.joins import broadcast_if_small
from starling.session import stored


def _whole_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .text(folder, wholetext=True)
        .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))
    )


def split_lines(files: DataFrame, path_col: str = "path", text_col: str = "body") -> DataFrame:
    """One row per text line of each file: file_path, line_no (from 1), line.

    A single newline ending the file does not start another line; any other
    empty line is kept (and is a bad record when staged).
    """
    text = F.regexp_replace(F.col(text_col), r"\r?\n\z", "")
    return files.select(
        F.col(path_col).alias("file_path"),
        F.posexplode(F.split(text, r"\r?\n")).alias("pos", "line"),
    ).select("file_path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def read_log_lines(spark: SparkSession, folder: str, pattern: str = "*.{json,json.gz}") -> DataFrame:
    """Every line of every log file under ``folder``, compressed or not, recursively:
    file_path, line_no (from 1) and line.

    A large file is read by many tasks, a range of bytes each. The first pass keeps
    the lines with their place inside their range; adding the lines of the file's
    earlier ranges, one number per range, gives their numbers in the second.
    """
    read = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .option("lineSep", "\n")
        .text(folder)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("place"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )
    lines = stored(read, "log-lines")
    ranges = lines.groupBy("file_path", "start").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    earlier = Window.partitionBy("file_path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("file_path", "start", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    numbered = lines.join(broadcast_if_small(ranges), ["file_path", "start"])
    return numbered.select("file_path", (F.col("place") + F.col("shift")).cast("int").alias("line_no"), "line")


def read_song_files(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """Every song file under ``folder``, recursively: path and body."""
    return _whole_files(spark, folder, pattern)
