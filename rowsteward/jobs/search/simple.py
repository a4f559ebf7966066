"""Simple lexeme search. A match must contain all of the term's lexemes; a term with no lexemes matches nothing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    col,
    count,
    explode,
    lit,
    lower,
    size,
    sort_array,
    when,
)

from rowsteward.functions.lexemes import extract_lexemes
from rowsteward.jobs.search.index import (
    DEFAULT_SHARDS,
    DocumentIndex,
    fetch,
    select_texts_with_file_id,
)
from rowsteward.operators import bitmaps
from rowsteward.plans.shaping import with_pushdown_barrier
from rowsteward.sources.inputs import (
    read_table,
    repartition_small_scan,
    stream_table,
    table_path,
)
from rowsteward.sources.workspace import Workspace
from rowsteward.streaming.runner import finish, start_foreach_batch

DEFAULT_TERM = "Things"


def text_lexemes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the documents with all original columns plus a sorted ``lexemes`` array."""
    documents = repartition_small_scan(
        spark.read.parquet(table_path(input_dir, "documents")), "doc_id"
    )
    enriched = documents.withColumn("lexemes", sort_array(extract_lexemes(col("text"))))
    stored = Workspace(spark, output_dir).table("documents").replace(enriched).read()
    return stored.select(
        "doc_id",
        array_join("lexemes", " ").alias("lexemes"),
        array_size("lexemes").alias("lexeme_count"),
    )


def text_match(
    spark: SparkSession, input_dir: str, *, term: str = DEFAULT_TERM
) -> DataFrame:
    """Flag every document that matches a search term, without using an index. The flag is null for null text."""
    documents = repartition_small_scan(
        read_table(spark, input_dir, "documents"), "doc_id"
    )
    return documents.select(
        "doc_id", _has_all_lexemes(extract_term_lexemes(spark, term)).alias("is_match")
    )


def postings_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Build and store an inverted index over all documents, overwriting any existing index.

    Posting lists are stored as blocks of document IDs: bitmaps for dense blocks and short arrays for sparse ones.
    """
    index = DocumentIndex(Workspace(spark, output_dir))
    index.rebuild(
        build_postings(
            repartition_small_scan(
                select_texts_with_file_id(read_table(spark, input_dir, "documents")),
                "doc_id",
            )
        ),
        shards,
    )
    return bitmaps.unpack_blocks(index.read(), "doc_id").drop("file")


def postings_search(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    term: str = DEFAULT_TERM,
    shards: int = DEFAULT_SHARDS,
    reuse_index: bool = False,
) -> DataFrame:
    """Index the documents, look up a search term and return the matching documents.

    Intersects the posting blocks of the term's lexemes, then rechecks each candidate's text. With ``reuse_index``,
    the existing index in the output directory is used as is, and unindexed files are scanned directly.
    """
    documents = read_table(spark, input_dir, "documents")
    index = DocumentIndex(Workspace(spark, output_dir))
    if not reuse_index:
        index.rebuild(
            build_postings(
                repartition_small_scan(select_texts_with_file_id(documents), "doc_id")
            ),
            shards,
        )
    query_lexemes = extract_term_lexemes(spark, term)
    matching_blocks = bitmaps.intersect_blocks(
        index.lookup(query_lexemes), len(query_lexemes), within=["file"]
    )
    candidates = fetch(documents, bitmaps.unpack_blocks(matching_blocks, "doc_id"))
    if reuse_index:
        candidates = candidates.unionByName(
            index.unindexed(documents, table_path(input_dir, "documents"))
        )
    # A plain filter would be pushed below the join and evaluated on every document in each scanned file.
    rechecked = with_pushdown_barrier(
        candidates, "is_match", _has_all_lexemes(query_lexemes)
    )
    return rechecked.filter("is_match").select("doc_id", "lang", "source", "text")


def postings_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Update the inverted index as documents arrive, and return each lexeme's document count and ID range."""
    workspace = Workspace(spark, output_dir)
    index = DocumentIndex(workspace)
    documents = select_texts_with_file_id(stream_table(spark, input_dir, "documents"))
    index.start_empty(build_postings(documents), shards)

    def index_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > index.table.notes.get("last_batch", -1):
            index.add(
                build_postings(repartition_small_scan(batch, "doc_id")),
                last_batch=batch_id,
            )

    finish(start_foreach_batch(documents, workspace.progress("postings"), index_batch))
    return (
        bitmaps.unpack_blocks(index.read(), "doc_id")
        .groupBy("lexeme")
        .agg(
            count("*").alias("doc_count"),
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
        )
    )


def build_postings(documents: DataFrame) -> DataFrame:
    """Build blocks of document IDs per ``lexeme`` and ``file``. Lexemes are deduplicated within each input row."""
    postings = documents.select(
        explode(extract_lexemes(col("text"))).alias("lexeme"), "file", "doc_id"
    )
    return bitmaps.pack_blocks(postings, ["lexeme", "file"], "doc_id")


def extract_term_lexemes(spark: SparkSession, term: str) -> list[str]:
    """Extract a search term's lexemes using the same expression that is applied to documents."""
    return (
        spark.sql("SELECT :term AS term", args={"term": term})
        .select(extract_lexemes(col("term")))
        .first()[0]
    )


def _has_all_lexemes(lexemes: list[str]) -> Column:
    """Check whether ``text`` contains all ``lexemes``. Null text yields null, and an empty list matches nothing."""
    text = col("text")
    # A word contains its lexeme apart from a trailing "y", so a substring check rejects most texts before tokenizing.
    may_match = (
        lower(text).contains(max(lexemes, key=len).removesuffix("y"))
        if lexemes
        else lit(False)
    )
    has_all = (
        size(array_except(lit(lexemes).cast("array<string>"), extract_lexemes(text)))
        == 0
    )
    return when(text.isNotNull(), may_match & has_all)
