"""Input table readers. Table ``t`` is stored at ``<input_dir>/t.parquet``, as a Parquet file or directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from rowsteward.plans.sizes import estimate_size_bytes
from rowsteward.settings import STREAM_BATCH_BYTES
from rowsteward.sources.schemas import SCHEMAS

# Typical size of a Parquet row group, the smallest unit for splitting a file across tasks.
_ROW_GROUP_BYTES = 128 << 20

# By default, Spark silently skips files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "100000000d"


def table_path(input_dir: str, name: str) -> str:
    return f"{input_dir}/{name}.parquet"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(input_dir, name))


def read_tables(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, input_dir, name) for name in names]


def stream_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, picking up new files as they are added."""
    # The file source rejects a single-file path, but accepts a glob matching either a file or a directory.
    return stream_files(spark, table_path(input_dir, "{" + name + "}"), SCHEMAS[name])


def stream_files(spark: SparkSession, pattern: str, schema: str) -> DataFrame:
    """Stream all Parquet files matching ``pattern``, regardless of modification time."""
    options = {
        "maxBytesPerTrigger": STREAM_BATCH_BYTES.of(spark),
        "maxFileAge": _UNLIMITED_FILE_AGE,
    }
    return spark.readStream.schema(schema).options(**options).parquet(pattern)


def source_row_id() -> Column:
    """Return a row ID that distinguishes duplicate rows in a Parquet scan and is stable across task retries."""
    return xxhash64("_metadata.file_path", "_metadata.row_index")


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan that is too small to split across all cores. Use before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        estimate_size_bytes(df) < num_cores * _ROW_GROUP_BYTES
        and len(df.inputFiles()) < num_cores
    )
    return df.repartition(num_cores, key) if is_small else df
