"""Read directories of text files as numbered lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    split,
    url_decode,
)

from rowsteward.operators.joins import lookup_join
from rowsteward.plans.checkpoints import checkpoint
from rowsteward.sources.inputs import read_table, stream_table

FILE_KEYS = ["server", "file_name"]
LINE_KEYS = [*FILE_KEYS, "line_no"]


def read_text_folder(spark: SparkSession, input_dir: str, suffix: str) -> DataFrame:
    """Recursively read files ending in ``suffix`` under ``input_dir`` into the ``file_lines`` schema.

    The server name is taken from each file's parent directory. Large files are read in parallel: lines are
    numbered within each split, then offset by the line counts of the preceding splits.
    """
    raw_df = spark.read.text(
        input_dir, lineSep="\n", pathGlobFilter=f"*{suffix}", recursiveFileLookup=True
    )
    lines_df = checkpoint(
        raw_df.select(
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("place"),
            regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )
    splits_df = lines_df.groupBy("path", "split").agg(
        count("*").alias("lines"), F.max("place").alias("last_place")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("path").orderBy("split"))
    # The path is a URI, where "+" is literal. Escape it so url_decode does not turn it into a space.
    path_segments = split(url_decode(replace("path", lit("+"), lit("%2B"))), "/")
    offsets_df = splits_df.select(
        "path",
        "split",
        element_at(path_segments, -2).alias("server"),
        element_at(path_segments, -1).alias("file_name"),
        (last_line_no - col("last_place")).alias("shift"),
    )
    joined_df = lookup_join(lines_df, offsets_df, ["path", "split"])
    return joined_df.select(
        *FILE_KEYS, (col("place") + col("shift")).alias("line_no"), "line"
    )


def read_lines(
    spark: SparkSession, input_dir: str, suffix: str, raw_files: bool = False
) -> DataFrame:
    """Read the lines of files ending in ``suffix``, from either the ``file_lines`` table or the raw files."""
    if raw_files:
        return read_text_folder(spark, input_dir, suffix)
    return read_table(spark, input_dir, "file_lines").filter(
        col("file_name").endswith(suffix)
    )


def stream_lines(spark: SparkSession, input_dir: str, suffix: str) -> DataFrame:
    return stream_table(spark, input_dir, "file_lines").filter(
        col("file_name").endswith(suffix)
    )
