"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_physical_plan

_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
address audit band block component content copy count depth document draw epoch fault fingerprint hashes ids key kept
label lines n_tokens node origin place position row rows score secrets span start weight words _salt
""".split()


def table(spark: SparkSession, schema: pa.Schema, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing columns with nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_corpus_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text, lang, source) DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(table(spark, _DOCUMENT_SCHEMA, rows).coalesce(2))


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in rows.columns
        }
    )


def prose(
    rng: Random, num_words: int, syllables: str = "th an er in on re at en ou st"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        operator in get_physical_plan(df)
        for operator in ("EvalPython", "InPandas", "InArrow")
    )
