"""Full-text search with English stemming, so "connections" also matches "connected" and "connecting"."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, size

from rowsteward.functions.arrays import join_sorted
from rowsteward.functions.english import tokens, with_lexemes
from rowsteward.jobs.search.index import (
    DEFAULT_SHARDS,
    DocumentIndex,
    InvertedIndex,
    StaleIndex,
    fetch,
    select_texts_with_file_id,
)
from rowsteward.jobs.search.simple import DEFAULT_TERM
from rowsteward.sources.inputs import read_table, repartition_small_scan, table_path
from rowsteward.sources.workspace import Workspace


def text_search_stemmed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    term: str = DEFAULT_TERM,
    shards: int = DEFAULT_SHARDS,
    reuse_index: bool = False,
) -> DataFrame:
    """Index the documents by English stems and return those that contain every lexeme of a search term.

    Email addresses, URLs, paths and numbers are also searchable. ``matched_words`` lists the word forms that
    matched in each document. A term with only stop words matches nothing. With ``reuse_index``, the existing
    index in the output directory is used as is, and ``StaleIndex`` is raised if it is missing documents.

    The index has two tables: ``tokens`` maps each token to its documents, and ``vocabulary`` maps each lexeme
    to its tokens. Each distinct word is therefore stemmed once, regardless of how many documents contain it.
    """
    documents = read_table(spark, input_dir, "documents")
    workspace = Workspace(spark, output_dir)
    postings = DocumentIndex(workspace, "tokens", key="token")
    vocabulary = InvertedIndex(workspace, "vocabulary")
    if not reuse_index:
        postings.rebuild(
            tokens(
                repartition_small_scan(select_texts_with_file_id(documents), "doc_id"),
                "text",
            ),
            shards,
        )
        vocabulary.rebuild(
            with_lexemes(postings.read().select("token").distinct()), shards
        )
    elif not tokens(
        postings.unindexed(documents, table_path(input_dir, "documents")), "text"
    ).isEmpty():
        raise StaleIndex(
            f"Document files were added or changed since the index in {workspace.path} was built"
        )
    query_lexemes = _extract_term_lexemes(spark, term, vocabulary)
    # Safe to collect: the stemmer strips a fixed set of suffixes, so each lexeme has a bounded number of forms.
    word_forms = vocabulary.lookup(query_lexemes)
    hits = postings.lookup([row.token for row in word_forms.collect()]).join(
        word_forms, "token"
    )
    hits_by_document = hits.groupBy("file", "doc_id").agg(
        size(collect_set("lexeme")).alias("found"),
        join_sorted(collect_set("token")).alias("matched_words"),
    )
    matches = fetch(
        documents, hits_by_document.filter(col("found") == len(query_lexemes))
    )
    return matches.select("doc_id", "lang", "source", "matched_words", "text")


def _extract_term_lexemes(
    spark: SparkSession, term: str, vocabulary: InvertedIndex
) -> list[str]:
    """Return the term's lexemes. The stemmer is slow to plan, so it runs only if a token is not in the vocabulary."""
    tokens_df = tokens(spark.sql("SELECT :term AS term", args={"term": term}), "term")
    query_tokens = {row.token for row in tokens_df.collect()}
    vocab_rows = vocabulary.read().filter(col("token").isin(query_tokens)).collect()
    return sorted(
        {
            row.lexeme
            for row in (
                vocab_rows
                if len(vocab_rows) == len(query_tokens)
                else with_lexemes(tokens_df).collect()
            )
        }
    )
