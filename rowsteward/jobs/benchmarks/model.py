"""A model of how settings affect throughput.

Settings tend to affect throughput multiplicatively, so the model is a ridge regression on ``log(1 + tps)``. Each
setting value is one feature, called a *term*. Numeric values also get terms for coarse-to-fine bins on a log
scale, which let the model generalise to unseen values. A run's terms are hashed, within its row, into a bounded
number of slots (feature hashing), so there can be any number of terms. The trained model is stored as a
human-readable table of term weights.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asinh,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode_outer,
    expm1,
    flatten,
    floor,
    greatest,
    inline_outer,
    least,
    lit,
    log1p,
    pmod,
    posexplode_outer,
    stddev_pop,
    struct,
    transform,
    when,
    xxhash64,
)

from rowsteward.functions.arrays import bind_once
from rowsteward.jobs.benchmarks.runs import deduplicate_settings
from rowsteward.operators.joins import lookup_join
from rowsteward.plans.checkpoints import checkpoint, write_scratch_table_and_measure
from rowsteward.plans.shaping import run_concurrently
from rowsteward.sources.stored_table import StoredTable
from rowsteward.sources.text_files import FILE_KEYS

# Bin widths for numeric settings, on a natural log scale.
_RANGE_WIDTHS = (2, 1, 0.25, 0.0625)

# The ridge penalty has roughly the weight of this many runs, so its influence shrinks as the training set grows.
_REGULARIZATION_IN_RUNS = 0.3

_NUMBER_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

_MIN_SAMPLE_WEIGHT = 0.001

_SLOTS = 1 << 18

# Cap on log throughput, so that the corresponding throughput stays finite.
_MAX_LABEL = 700.0


class ThroughputModel:
    """A trained throughput model, persisted in a stored table."""

    def __init__(self, table: StoredTable):
        self.table = table

    @classmethod
    def train(cls, runs: DataFrame, table: StoredTable) -> "ThroughputModel":
        """Fit on the ``mean_tps`` and ``settings`` of all materialised ``runs``, including zero-throughput runs."""
        spark = runs.sparkSession
        labelled = runs.withColumn("label", least(log1p("mean_tps"), lit(_MAX_LABEL)))
        summary = labelled.agg(
            count("*"), avg("label"), stddev_pop("label"), avg("mean_tps")
        )
        (run_count, mean_label, stddev_label, mean_tps), (terms, slots) = (
            run_concurrently(
                spark,
                summary.first,
                lambda: write_scratch_table_and_measure(
                    _find_shared_terms(labelled), collect_set("slot")
                ),
            )
        )
        slots = sorted(slots)
        intercept = mean_label or 0.0
        weights = [0.0] * len(slots)
        if slots and stddev_label:
            intercept, weights = _fit(
                _build_training_examples(labelled, terms),
                slots,
                _REGULARIZATION_IN_RUNS * stddev_label / run_count,
            )
        slot_weights = pa.table(
            {
                "slot": pa.array(slots, pa.string()),
                "weight": pa.array(weights, pa.float64()),
            }
        )
        weighted_terms = terms.join(
            broadcast(spark.createDataFrame(slot_weights)), "slot"
        )
        return cls(
            table.replace(
                weighted_terms,
                intercept=intercept,
                training_runs=run_count,
                training_mean=mean_tps,
            )
        )

    def effects(self, entries: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the combined ``effect`` on log throughput of each key's ``name`` and ``setting`` pairs."""
        weighted_terms = lookup_join(
            _with_terms(entries),
            self.table.read().select("term", "weight"),
            ["term"],
            "left",
        )
        return weighted_terms.groupBy(*keys).agg(
            coalesce(F.sum("weight"), lit(0.0)).alias("effect")
        )

    def predict(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return ``predicted_tps`` for each row's ``settings``. ``keys`` must uniquely identify a row."""
        label = col("effect") + self.table.notes["intercept"]
        predicted = expm1(least(greatest(label, lit(0.0)), lit(_MAX_LABEL)))
        return self.effects(_explode_settings(rows, keys), keys).select(
            *keys, predicted.alias("predicted_tps")
        )

    def tried_values(self) -> DataFrame:
        """Return each ``name`` and ``setting`` used by several but not all training runs, with its ``runs`` count."""
        values = self.table.read().select("name", "setting", "runs").dropna()
        return values.filter(col("runs") < self.table.notes["training_runs"])


def _explode_settings(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.select(
        *keys, inline_outer(deduplicate_settings(col("settings")))
    ).select(*keys, "name", "setting")


def _terms(entry: Column) -> Column:
    """Return an entry's terms, value term first. "0.1" and "0.10" have the same terms; a null setting has none."""
    name, setting = entry["name"], entry["setting"]

    def build_terms(parsed: Column) -> Column:
        number = when(F.abs(parsed) < math.inf, parsed)
        value_term = concat(name, lit(" = "), coalesce(number.cast("string"), setting))
        log_scaled = asinh(number)
        bin_terms = (
            concat(name, lit(f" in {width}-wide range "), floor(log_scaled / width))
            for width in _RANGE_WIDTHS
        )
        return array_compact(array(value_term, *bin_terms))

    return bind_once(
        when(setting.rlike(_NUMBER_PATTERN), setting.cast("double")), build_terms
    )


def _with_terms(entries: DataFrame) -> DataFrame:
    return entries.select(
        "*", posexplode_outer(_terms(struct("name", "setting"))).alias("place", "term")
    )


def _hash_term(term: Column) -> Column:
    return pmod(xxhash64(term), lit(_SLOTS)).cast("string")


def _find_shared_terms(runs: DataFrame) -> DataFrame:
    """Return the terms that occur in more than one run. A term seen in a single run would only fit its noise."""
    terms = (
        _with_terms(_explode_settings(runs, ["label"]))
        .dropna(subset=["term"])
        .groupBy("term")
        .agg(
            F.min("name").alias("name"),
            F.min(when(col("place") == 0, col("setting"))).alias("setting"),
            count("*").alias("runs"),
            count_if(col("label") == 0).alias("stalls"),
        )
    )
    return terms.filter(col("runs") > 1).withColumn("slot", _hash_term(col("term")))


def _build_training_examples(runs: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each run's ``label``, hashed terms (``slots``) and sample weight (``trust``).

    A stalled run is an extreme outlier on a log scale and may be accidental, so it is weighted by how often other
    runs sharing one of its terms also stalled. Only stalled runs are exploded to compute this.
    """
    run_terms = flatten(transform(deduplicate_settings(col("settings")), _terms))
    runs_with_terms = runs.select(*FILE_KEYS, "label", run_terms.alias("terms"))
    stalled = runs_with_terms.filter(col("label") == 0).withColumn(
        "term", explode_outer("terms")
    )
    stall_rate = F.max((col("stalls") - 1) / (col("runs") - 1))
    sample_weight = greatest(stall_rate**2, lit(_MIN_SAMPLE_WEIGHT)).alias("trust")
    weighted_stalls = (
        lookup_join(stalled, terms, ["term"], "left")
        .groupBy(*runs_with_terms.columns)
        .agg(sample_weight)
    )
    examples = (
        runs_with_terms.filter(col("label") > 0)
        .withColumn("trust", lit(1.0))
        .union(weighted_stalls)
    )
    return examples.select(
        "label", "trust", transform("terms", _hash_term).alias("slots")
    )


def _fit(
    examples: DataFrame, slots: list[str], reg_param: float
) -> tuple[float, Sequence[float]]:
    # Index only the slots in use to keep the feature vectors short.
    vectorizer = CountVectorizerModel.from_vocabulary(
        slots, inputCol="slots", outputCol="features"
    )
    regression = LinearRegression(
        regParam=reg_param, standardization=False, weightCol="trust"
    )
    model = regression.fit(checkpoint(vectorizer.transform(examples).drop("slots")))
    return model.intercept, model.coefficients.toArray()
