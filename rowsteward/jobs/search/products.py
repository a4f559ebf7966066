"""Full-text search over current product names, kept up to date as products are renamed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bit_and,
    col,
    count,
    explode,
    min_by,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from rowsteward.functions.lexemes import extract_lexemes
from rowsteward.operators.joins import lookup_join, salted_join
from rowsteward.plans.checkpoints import write_scratch_table
from rowsteward.sources.inputs import read_table, stream_table
from rowsteward.sources.upserts import UpsertRule, latest_by
from rowsteward.sources.workspace import Workspace
from rowsteward.streaming.live_index import IndexedTable, sorted_by
from rowsteward.streaming.runner import finish, start_foreach_batch

_INDEX_NAME = "by_lexeme"


def product_search_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    searches: str | None = None
) -> DataFrame:
    """Maintain a text index as products are renamed, then run a batch of multi-word searches against it.

    The ``products`` table holds each product's latest name, and lexemes of old names are removed from the index.
    ``searches`` is the path to a Parquet table with a ``search_text`` column. By default, all historical names
    are searched.
    """
    workspace = Workspace(spark, output_dir)
    versions = stream_table(spark, input_dir, "goods_history").select(
        "goods_id", "good_name", "seq"
    )
    products = get_indexed_products(workspace)
    products.table.create(versions.schema)

    def upsert_batch(batch: DataFrame, _: int) -> None:
        products.table.upsert(batch)
        products.refresh()

    finish(start_foreach_batch(versions, workspace.progress("products"), upsert_batch))
    products.refresh()
    names = read_table(spark, input_dir, "goods_history").select(
        col("good_name").alias("search_text")
    )
    return count_hits(products, spark.read.parquet(searches) if searches else names)


def get_indexed_products(workspace: Workspace) -> IndexedTable:
    rule = UpsertRule(["goods_id"], latest_by("seq", ["good_name"]))
    table = workspace.table("products", rule=rule, layout=sorted_by("goods_id"))
    return IndexedTable(
        workspace, table, "goods_id", {_INDEX_NAME: extract_lexemes(col("good_name"))}
    )


def count_hits(products: IndexedTable, searches: DataFrame) -> DataFrame:
    """For each distinct ``search_text``, return the count and ID range of products whose name has all its lexemes.

    A query with no lexemes matches nothing. Queries with the same lexemes are evaluated only once.
    """
    query_lexemes = sort_array(extract_lexemes(col("search_text"))).alias("wanted")
    queries = write_scratch_table(
        searches.select("search_text").distinct().select("search_text", query_lexemes)
    )
    candidates = _intersect_posting_bitmaps(
        products.indexes[_INDEX_NAME].read(), queries.select("wanted").distinct()
    )
    candidate_products = products.fetch(
        candidates, extract_lexemes(col("good_name")).alias("present")
    )
    hit_counts = (
        candidate_products.filter(size(array_except("wanted", "present")) == 0)
        .groupBy("wanted")
        .agg(
            count("*").alias("hits"),
            F.min("goods_id").alias("first_goods_id"),
            F.max("goods_id").alias("last_goods_id"),
        )
    )
    return (
        salted_join(queries, hit_counts, ["wanted"], "left")
        .drop("wanted")
        .fillna(0, ["hits"])
    )


def _intersect_posting_bitmaps(index: DataFrame, searches: DataFrame) -> DataFrame:
    """For each ``wanted`` lexeme array, return the bitmap of products that contain all of its lexemes.

    Each search starts from the bitmap words of its rarest lexeme and probes the other lexemes only at those
    positions. This avoids a join explosion when a lexeme appears in most products and most searches.
    """
    query_terms = searches.withColumn("term", explode("wanted"))
    postings = write_scratch_table(
        lookup_join(index, query_terms.select("term").distinct(), ["term"], "left_semi")
    )
    term_counts = lookup_join(
        query_terms, postings.groupBy("term").count(), ["term"], "left"
    )
    rarest_terms = term_counts.groupBy("wanted").agg(
        min_by("term", struct(zeroifnull("count"), "term")).alias("term")
    )
    seed_postings = lookup_join(postings, rarest_terms, ["term"])
    probes = seed_postings.select("wanted", "word", explode("wanted").alias("term"))
    return (
        lookup_join(probes, postings, ["term", "word"])
        .groupBy("wanted", "word")
        .agg(bit_and("bits").alias("bits"), count("*").alias("found"))
        .filter((col("found") == size("wanted")) & (col("bits") != 0))
        .drop("found")
    )
