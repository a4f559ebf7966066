"""Train a throughput model on past benchmark runs and recommend settings."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expm1, inline, lit, pmod, row_number, struct

from rowsteward.jobs.benchmarks.model import ThroughputModel
from rowsteward.jobs.benchmarks.runs import (
    read_benchmark_snapshots,
    deduplicate_settings,
    read_runs_with_settings,
)
from rowsteward.jobs.snapshots.history import RESTART_CONTEXT, get_latest_settings
from rowsteward.operators.joins import lookup_join
from rowsteward.operators.ordered import RunningSum, with_running_aggregates
from rowsteward.plans.checkpoints import write_scratch_table
from rowsteward.sources.inputs import read_table
from rowsteward.sources.text_files import FILE_KEYS
from rowsteward.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Turning these settings off trades durability for throughput.
DURABILITY_SETTINGS = ("fsync", "full_page_writes", "synchronous_commit")


def throughput_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    hold_out_every: int = 4
) -> DataFrame:
    """Train the throughput model and score a holdout set, by default every fourth run of each server.

    The model is stored as ``model``. The mean absolute error of ``predictions`` is logged and saved in that
    table's metadata, along with the error of a baseline that always predicts the training mean.
    """
    workspace = Workspace(spark, output_dir)
    numbered_runs = with_running_aggregates(
        read_runs_with_settings(spark, input_dir),
        ["server"],
        ["file_name"],
        {"earlier_runs": RunningSum(lit(1))},
        like=read_benchmark_snapshots(spark, input_dir),
    )
    runs = write_scratch_table(numbered_runs)
    is_held_out = pmod(col("earlier_runs") + 1, lit(hold_out_every)) == 0
    model = ThroughputModel.train(runs.filter(~is_held_out), workspace.table("model"))

    estimates = {
        "model_error": col("predicted_tps"),
        "baseline_error": lit(model.table.notes["training_mean"]),
    }
    errors = Observation()
    predicted = model.predict(
        runs.filter(is_held_out), [*FILE_KEYS, "mean_tps"]
    ).observe(
        errors,
        *(
            avg(F.abs(estimate - col("mean_tps"))).alias(name)
            for name, estimate in estimates.items()
        )
    )
    predictions_table = workspace.table("predictions").replace(predicted)
    log.info(
        "Held-out error: %(model_error)s tps, against %(baseline_error)s for the training mean",
        errors.get,
    )
    return predictions_table.annotate(**errors.get).read()


def settings_advice(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    min_gain: float = 0.05,
    min_runs: int = 3
) -> DataFrame:
    """Train on all runs and recommend setting changes for each server, ranked by expected gain.

    Each of a server's latest settings is compared with the best value used in at least ``min_runs`` runs.
    ``expected_gain`` is the relative throughput increase from that change alone; changes that gain less than
    ``min_gain`` are omitted. Changes that require a restart or risk data loss are flagged.
    """
    workspace = Workspace(spark, output_dir)
    model = ThroughputModel.train(
        write_scratch_table(read_runs_with_settings(spark, input_dir)),
        workspace.table("model"),
    )
    candidates = model.effects(
        model.tried_values().filter(col("runs") >= min_runs),
        ["name", "setting", "runs"],
    )
    best_values = candidates.groupBy("name").agg(
        F.max(struct("effect", "runs", "setting")).alias("best")
    )

    latest_settings = get_latest_settings(
        read_table(spark, input_dir, "server_snapshots")
    )
    entries = latest_settings.select(
        "server", inline(deduplicate_settings(col("settings")))
    )
    current_effects = model.effects(
        entries, ["server", "name", "setting", "unit", "context"]
    )

    gain = expm1(col("best.effect") - col("effect"))
    # Each window partition is bounded by the number of settings in one snapshot.
    gain_window = Window.partitionBy("server").orderBy(gain.desc(), "name")
    recommendations = (
        lookup_join(current_effects, best_values, ["name"])
        .filter(gain >= min_gain)
        .select(
            "server",
            row_number().over(gain_window).alias("advice_rank"),
            "name",
            col("setting").alias("current_setting"),
            col("best.setting").alias("advised_setting"),
            "unit",
            gain.alias("expected_gain"),
            col("best.runs").alias("supporting_runs"),
            col("context").eqNullSafe(RESTART_CONTEXT).alias("needs_restart"),
            (
                col("name").isin(*DURABILITY_SETTINGS) & (col("best.setting") == "off")
            ).alias("risks_data_loss"),
        )
    )
    return workspace.table("advice").replace(recommendations).read()
