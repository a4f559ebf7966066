"""Generate large random tables for index and search benchmarks. Output is deterministic for a given size and seed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, floor, lit, lpad, overlay
from pyspark.sql.types import StructType

from rowsteward.functions.draws import scale_to_integer, choose_uniformly, uniform
from rowsteward.operators.updates import conform
from rowsteward.sources.inputs import read_table
from rowsteward.sources.workspace import Workspace

ORDERS_SCHEMA = (
    "id bigint, user_id int, order_date date, status string, some_text string"
)

# Values to sample from. Each entry is equally likely, and None produces a null.
FLAG_LABELS = ("Yes", "No", "Maybe")
ORDER_STATUSES = (
    "returned",
    "returned",
    "completed",
    "completed",
    "placed",
    "placed",
    "shipped",
    None,
)
ORDER_WORDS = (
    ("go", "space", "sun", "London", None),
    ("the", "capital", "of", "Great", "Britain", None),
    ("some", "another", "example", "with", "words", None),
)
MAX_USER_ID = 70
FIRST_ORDER_DATE = date(2019, 1, 1)
ORDER_DAYS = 300


def gen_flag_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    size: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Generate a table of ids, texts and labels. ``size`` defaults to the row count of ``good_sales``."""
    flags = random_flags(_ids(spark, input_dir, size), seed)
    return Workspace(spark, output_dir).table("flags").replace(flags, seed=seed).read()


def gen_text_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    size: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Generate a table of orders with short texts. ``size`` defaults to the row count of ``good_sales``."""
    schema = StructType.fromDDL(ORDERS_SCHEMA)
    table = Workspace(spark, output_dir).table("orders").create(schema)
    return table.replace(
        conform(random_orders(_ids(spark, input_dir, size), seed), schema), seed=seed
    ).read()


def random_flags(ids: DataFrame, seed: int) -> DataFrame:
    row_id = col("id")
    digits = lpad(floor(uniform(row_id, seed, "number") * 1e15).cast("string"), 15, "0")
    return ids.select(
        row_id,
        concat(row_id.cast("string"), overlay(digits, lit("."), 2, 0)).alias("col2"),
        choose_uniformly(uniform(row_id, seed, "label"), FLAG_LABELS).alias("is_okay"),
    )


def random_orders(ids: DataFrame, seed: int) -> DataFrame:
    row_id = col("id")
    words = [
        choose_uniformly(uniform(row_id, seed, f"word {pos}"), choices)
        for pos, choices in enumerate(ORDER_WORDS)
    ]
    return ids.select(
        row_id,
        scale_to_integer(uniform(row_id, seed, "user"), MAX_USER_ID).alias("user_id"),
        (
            lit(FIRST_ORDER_DATE)
            + scale_to_integer(uniform(row_id, seed, "date"), ORDER_DAYS)
        ).alias("order_date"),
        choose_uniformly(uniform(row_id, seed, "status"), ORDER_STATUSES).alias(
            "status"
        ),
        concat_ws(" ", *words).alias("some_text"),
    )


def _ids(spark: SparkSession, input_dir: str, size: int | None) -> DataFrame:
    if size is None:
        size = read_table(spark, input_dir, "good_sales").count()
    return spark.range(1, size + 1)
