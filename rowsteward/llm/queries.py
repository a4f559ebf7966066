"""Queries that run each operator with default parameters on a table in the input directory and return flat columns."""

import json
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    format_string,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    transform,
)

from rowsteward.functions.arrays import join_sorted
from rowsteward.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
)
from rowsteward.llm.digests import joined_sha256
from rowsteward.llm.languages import identify_languages, train_language_model
from rowsteward.llm.license_scan import find_licenses
from rowsteward.llm.mixing import mix_sources
from rowsteward.llm.near_duplicates import find_near_duplicate_groups
from rowsteward.llm.packing import pack_documents, explode_pieces, schedule_steps
from rowsteward.llm.page_text import extract_main_text
from rowsteward.llm.prefix_trie import Trie, build_prefix_trie
from rowsteward.llm.quality_model import score_quality, train_quality_model
from rowsteward.llm.quality_rules import evaluate_documents
from rowsteward.llm.secret_scan import ENTROPY_KIND, SECRET_PATTERNS, find_secrets
from rowsteward.llm.similar_vectors import find_similar_vector_groups
from rowsteward.llm.tables import read_corpus_table, read_documents
from rowsteward.llm.tokens import read_tokenizer
from rowsteward.llm.tool_calls import format_chats
from rowsteward.sources.inputs import repartition_small_scan

_IDS_PER_PIECE = 1 << 12


def license_notices(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the license notices found in each document, with their terms and positions."""
    return find_licenses(read_documents(spark, input_dir))


def secret_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the locations of credentials in each document without exposing their values.

    ``spans`` lists all findings as ``kind:start:end``. The counts and ``base_sha256`` cover known patterns
    only, so they are unaffected by tuning the entropy thresholds.
    """

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    pattern_matches = F.filter("secrets", lambda span: span["kind"] != ENTROPY_KIND)
    return find_secrets(read_documents(spark, input_dir)).select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in SECRET_PATTERNS),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents and predict each document's language proportions."""
    is_held_out = _fold_id(4) == 2
    documents = read_documents(spark, input_dir)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~is_held_out))
    )
    proportions = transform(
        "languages",
        lambda entry: format_string("%s:%.2f", entry["lang"], entry["proportion"]),
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        array_join(proportions, ",").alias("languages"),
    )


def quality_scores(
    spark: SparkSession, input_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Train the quality classifier on 80% of the labels and score every document."""
    is_held_out = _fold_id(5) == 0
    documents = read_documents(spark, input_dir)
    labels = read_corpus_table(spark, input_dir, "labels").filter(~is_held_out)
    weights = train_quality_model(
        documents, labels.select("doc_id", col("quality").alias("label"))
    )
    return score_quality(documents, weights).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate each document against the limits learned for its language and source, and list its outlier signals."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluate_documents(read_documents(spark, input_dir)).select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the placement of each document piece."""
    return get_piece_placements(
        pack_documents(read_documents(spark, input_dir), read_tokenizer(tokenizer_file))
    ).drop("ids")


def get_piece_placements(sequences: DataFrame) -> DataFrame:
    """Return one row per packed piece with its document span, sequence position, training step and token ``ids``."""
    columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step",
        "rank",
    ]
    pieces = explode_pieces(sequences).withColumn("ids_crc32", crc32("ids"))
    return pieces.join(schedule_steps(sequences), "sequence_id").select(*columns, "ids")


def duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents, and keep the first of each group."""
    return find_near_duplicate_groups(read_documents(spark, input_dir)).drop("n_rows")


def formatted_chats(
    spark: SparkSession, input_dir: str, tools_file: str | None = None
) -> DataFrame:
    """Format conversations as ordered canonical JSON, validating tool calls against schemas keyed by tool name."""
    tool_schemas = json.loads(Path(tools_file).read_text("utf-8")) if tools_file else {}
    return format_chats(
        read_corpus_table(spark, input_dir, "conversations"), tool_schemas
    )


def source_mixture(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resample the corpus at the same size with more balanced source weights. Return one row per sampled copy."""
    mixture = mix_sources(read_documents(spark, input_dir))
    return mixture.select("document.doc_id", "document.source", "*").drop("document")


def duplicate_vectors(
    spark: SparkSession, input_dir: str, min_cosine: float = 0.98
) -> DataFrame:
    """Group near-duplicate embeddings within each label by cosine similarity, and keep the first of each group."""
    return find_similar_vector_groups(
        read_corpus_table(spark, input_dir, "embeddings"), min_cosine
    )


def shared_prefixes(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each distinct conversation prefix with its conversation count and the tokens saved by sharing it."""
    return get_nodes_with_digests(
        build_prefix_trie(read_corpus_table(spark, input_dir, "conversations"))
    )


def get_nodes_with_digests(trie: Trie) -> DataFrame:
    """Return trie nodes with ``ends_sha256``, a hash of the sorted, comma-joined ids of conversations ending there."""
    sorted_ends = trie.ends.repartitionByRange("node", "conv_id").sortWithinPartitions(
        "node", "conv_id"
    )
    chunked_ends = sorted_ends.withColumn(
        "piece_no",
        call_function("div", monotonically_increasing_id(), lit(_IDS_PER_PIECE)),
    )
    pieces = chunked_ends.groupBy("node", "piece_no").agg(
        F.min("conv_id").alias("first"),
        join_sorted(collect_list("conv_id")).alias("piece"),
    )
    columns = [
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    ]
    nodes_with_digests = trie.nodes.join(
        joined_sha256(pieces, "node", "first", ","), "node", "left"
    )
    return nodes_with_digests.select(
        *columns, _sha256_or_empty_digest().alias("ends_sha256")
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate shared with the adjacent page."""
    return extract_main_text(
        repartition_small_scan(read_corpus_table(spark, input_dir, "pages"), "page_id")
    )


def repaired_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Repair each conversation with the minimum-cost edits that make user and assistant turns alternate."""
    return get_repaired_turns(
        repair_conversations(read_corpus_table(spark, input_dir, "conversations"))
    )


def conversation_repairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each conversation's violations, along with the cost and edits of its minimum-cost repair."""
    return get_repairs_with_digests(
        repair_conversations(read_corpus_table(spark, input_dir, "conversations"))
    )


def get_repairs_with_digests(spans: DataFrame) -> DataFrame:
    """Return the repair report with ``repaired_sha256``, a hash of each repaired conversation's ``role:text`` lines."""
    lines = transform(
        "repaired", lambda turn: concat_ws(":", turn["role"], turn["text"])
    )
    pieces = spans.withColumn("piece", array_join(lines, "\n"))
    single_span_digests = pieces.filter("is_whole").select(
        "conv_id", sha2("piece", 256).alias("sha256")
    )
    multi_span_digests = joined_sha256(
        pieces.filter(~col("is_whole") & (col("piece") != "")), "conv_id", "span", "\n"
    )
    report = build_repair_report(spans).join(
        single_span_digests.union(multi_span_digests), "conv_id", "left"
    )
    return report.withColumn("repaired_sha256", _sha256_or_empty_digest()).drop(
        "sha256"
    )


def _sha256_or_empty_digest() -> Column:
    return coalesce("sha256", sha2(lit(""), 256))


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
