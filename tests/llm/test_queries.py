import pytest

from rowsteward.cli import main
from rowsteward.llm import equivalent_sql, queries
from rowsteward.llm.__main__ import QUERY_GROUPS
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.duplicate_documents, equivalent_sql.SHINGLE_COMPONENTS_SQL),
        (queries.duplicate_vectors, equivalent_sql.COSINE_COMPONENTS_SQL),
    ],
    ids=["documents", "vectors"],
)
def test_duplicate_detection_matches_equivalent_sql_on_sample_tables(
    spark, medium_dir, query, statement
):
    assert_matches_sql(query(spark, medium_dir), statement, medium_dir)


def test_query_runs_from_cli(spark, small_dir, output):
    main(
        ["secret_report", "--input-dir", small_dir, "--result-dir", output],
        spark,
        QUERY_GROUPS,
    )
    assert (
        spark.read.parquet(output).count()
        == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    )
