"""Read corpus tables from an input directory, using the schemas stored in their Parquet files.

- ``documents``: doc_id, text, lang, source, n_chars
- ``labels``: doc_id, quality, toxic
- ``embeddings``: vec_id, embedding, label
- ``conversations``: conv_id, turn, role, text
- ``pages``: page_id, url, html
"""

from pyspark.sql import DataFrame, SparkSession

from rowsteward.sources.inputs import repartition_small_scan, table_path


def read_corpus_table(
    spark: SparkSession, input_dir: str, table_name: str
) -> DataFrame:
    return spark.read.parquet(table_path(input_dir, table_name))


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_corpus_table(spark, input_dir, "documents"), "doc_id"
    )
