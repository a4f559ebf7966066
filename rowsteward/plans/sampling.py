"""Detect hot keys from a bounded-size sample."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from rowsteward.plans.checkpoints import checkpoint_and_measure
from rowsteward.plans.sizes import is_small
from rowsteward.settings import MIN_SLICE_ROWS, shuffle_partitions

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32


def sample_for_skew(df: DataFrame, *columns: Column) -> tuple[DataFrame | None, int]:
    """Return a sample of ``columns`` and the sampled rows per *slice*, or ``(None, 0)`` if all rows fit in one slice.

    A slice is the maximum number of rows that one key may send to a task: a fraction of a balanced shuffle partition.
    The sample size and the number of keys larger than a slice therefore depend only on the partition count.
    The input is scanned once, sampled at the rate required for the minimum slice size, and then downsampled.
    """
    if is_small(df):
        return None, 0
    spark = df.sparkSession
    min_slice_rows = max(MIN_SLICE_ROWS.of(spark), 1)
    samples_per_slice = min(_SAMPLES_PER_SLICE, min_slice_rows)
    sample_df = df.select(*columns).sample(samples_per_slice / min_slice_rows, seed=1)
    checkpointed_df, sample_size = checkpoint_and_measure(sample_df, count("*"))
    if sample_size <= samples_per_slice:
        return None, 0
    target_size = samples_per_slice * _SLICES_PER_PARTITION * shuffle_partitions(spark)
    return (
        checkpointed_df.sample(min(target_size / sample_size, 1.0), seed=1 << 32),
        samples_per_slice,
    )
