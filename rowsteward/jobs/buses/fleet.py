"""Inner, outer, anti and cross joins between bus routes and vehicle models.

Many routes share a few models, so the join key is skewed. A right or full join would shuffle routes by model,
so unmatched models are found separately, from the distinct models in use, and routes always stay on the
streamed side of the join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from rowsteward.operators.joins import lookup_join
from rowsteward.plans.shaping import union_all
from rowsteward.sources.inputs import read_tables

_BUS_MODEL_COLUMNS = ["bus_id", "route", "id_model", "model_id", "model_name"]


def bus_model_inner(spark: SparkSession, input_dir: str) -> DataFrame:
    """Inner join each bus route to its assigned model."""
    return with_models(*read_fleet(spark, input_dir), "inner").select(
        *_BUS_MODEL_COLUMNS
    )


def bus_model_outer(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the left, right and full outer joins of routes to models, labelled by join type."""
    buses, models = read_fleet(spark, input_dir)
    pairs = union_all(
        [with_models(buses, models, "left"), find_unused_models(buses, models)]
    )
    join_types = (
        when(col("model_id").isNull(), lit(["left", "full"]))
        .when(col("id_model").isNull(), lit(["right", "full"]))
        .otherwise(lit(["left", "right", "full"]))
    )
    return pairs.select(explode(join_types).alias("join_kind"), *_BUS_MODEL_COLUMNS)


def bus_model_orphans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the routes without a known model and the models without a route."""
    buses, models = read_fleet(spark, input_dir)
    unmatched_by_side = {
        "bus": with_models(buses, models, "left_anti"),
        "model": find_unused_models(buses, models),
    }
    return union_all(
        df.withColumn("side", lit(side)) for side, df in unmatched_by_side.items()
    ).select("side", *_BUS_MODEL_COLUMNS)


def bus_model_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every possible assignment of a model to a route.

    The result is the Cartesian product of both tables, so this is the only cross join job. Spark broadcasts the
    model table if its files are small, and pairs the partitions of both tables otherwise.
    """
    buses, models = read_fleet(spark, input_dir)
    return buses.crossJoin(models).select(*_BUS_MODEL_COLUMNS)


def read_fleet(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    buses, models = read_tables(spark, input_dir, "bus", "model_bus")
    return buses.withColumnRenamed("id", "bus_id"), models.withColumnsRenamed(
        {"id": "model_id", "name": "model_name"}
    )


def with_models(buses: DataFrame, models: DataFrame, how: str) -> DataFrame:
    return lookup_join(
        buses, models.withColumn("id_model", col("model_id")), ["id_model"], how
    )


def find_unused_models(buses: DataFrame, models: DataFrame) -> DataFrame:
    return models.join(
        buses.select(col("id_model").alias("model_id")).distinct(),
        "model_id",
        "left_anti",
    )
