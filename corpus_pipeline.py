"""Build training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes the Spark session, the previous stage's output and the input directory. All but the last return
the ``documents`` schema. Every stage processes texts of any length without truncation, passes through extra
columns of any type, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rowsteward.llm.mixing import MixtureConfig, mix_sources
from rowsteward.llm.near_duplicates import drop_near_duplicates
from rowsteward.llm.packing import pack_documents
from rowsteward.llm.quality_rules import keep_good_documents
from rowsteward.llm.queries import get_piece_placements
from rowsteward.llm.secret_scan import redact_secrets
from rowsteward.llm.tables import read_corpus_table
from rowsteward.llm.tokens import read_tokenizer
from rowsteward.plans.checkpoints import write_scratch_table
from rowsteward.sources.inputs import repartition_small_scan

# Mixing runs after deduplication, so rebalance by downsampling large sources rather than upsampling small ones.
# Only as much data is dropped as the weights require, so a balanced corpus is unchanged. The loss is capped at 20%
# even if the target weights are missed; otherwise one tiny source would cause most other data to be dropped.
MIXTURE = MixtureConfig(size=0.8, max_epochs=1.0, grows=True)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are outliers for their language and source.

    Null and empty texts are dropped. Duplicate rows get the same result, and thresholds are inclusive.
    """
    return keep_good_documents(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates.

    Null and empty texts never match other documents and are kept, as are rows without an id. Duplicate rows are
    reduced to one.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``.

    Null and empty texts are unchanged. All rows are kept, including duplicates.
    """
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample each source to the token budget given by its weight in ``MIXTURE``.

    A null source is its own group, null and empty texts have zero weight, and duplicate rows are kept or dropped
    together.
    """
    return mix_sources(docs, MIXTURE).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per piece with its token ids, position and training step.

    A null or empty text yields only the EOS token, and duplicate rows are packed once per occurrence.
    """
    return get_piece_placements(pack_documents(docs, read_tokenizer()))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_scratch_table(
            stage(spark, repartition_small_scan(docs, "doc_id"), sf_dir)
        )
    return docs
