"""Register stored data in the Spark catalog. All tables are external, so dropping one does not delete its files."""

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_ATTACHED_TO_PROPERTY = "rowsteward.attachedTo"


def _fingerprint(location: str) -> str:
    # Hash the path, because Spark redacts property values that look like credentials, which a path can.
    return hashlib.sha256(location.encode()).hexdigest()


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class CatalogSchema:
    """A catalog schema, created if it does not exist."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(name)} LOCATION {_quote_literal(location)}"
        )

    def qualified(self, table: str) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def names(self, table: str, location: str) -> bool:
        """Return whether ``table`` exists and was registered for ``location``."""
        query = f"SHOW TBLPROPERTIES {self.qualified(table)} ({_quote_literal(_ATTACHED_TO_PROPERTY)})"
        return self.has(table) and self.spark.sql(query).first()[
            "value"
        ] == _fingerprint(location)

    def attach(
        self,
        table: str,
        location: str,
        table_schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Register the Parquet files at ``location`` as ``table``. Fails if another table already has that name."""
        if not self.names(table, location):
            partition_clause = (
                f"PARTITIONED BY ({', '.join(map(_quote_identifier, partition_by))})"
                if partition_by
                else ""
            )
            self.spark.sql(
                f"CREATE TABLE {self.qualified(table)} ({table_schema.toNullable().toDDL()}) USING parquet {partition_clause} "
                f"LOCATION {_quote_literal(location)} TBLPROPERTIES ({_quote_literal(_ATTACHED_TO_PROPERTY)} = {_quote_literal(_fingerprint(location))})"
            )

    def attach_bucketed(
        self,
        table: str,
        root_path: str,
        location: str,
        table_schema: StructType,
        keys: Sequence[str],
        num_buckets: int,
    ) -> None:
        """Register a bucketed table or atomically update its location. Fails if it exists for another ``root_path``."""
        if self.names(table, root_path):
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} SET LOCATION {_quote_literal(location)}"
            )
            return
        keys_sql = ", ".join(map(_quote_identifier, keys))
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table)} ({table_schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({keys_sql}) SORTED BY ({keys_sql}) INTO {num_buckets} BUCKETS "
            f"LOCATION {_quote_literal(location)} TBLPROPERTIES ({_quote_literal(_ATTACHED_TO_PROPERTY)} = {_quote_literal(_fingerprint(root_path))})"
        )

    def set_properties(self, table: str, properties: Mapping[str, object]) -> None:
        properties_sql = ", ".join(
            f"{_quote_literal(name)} = {_quote_literal(str(value))}"
            for name, value in properties.items()
        )
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} SET TBLPROPERTIES ({properties_sql})"
        )

    def add_partitions(self, table: str, column: str, values: Sequence[str]) -> None:
        """Register one partition per value, even if it has no files yet."""
        partition_specs = " ".join(
            f"PARTITION ({_quote_identifier(column)} = {_quote_literal(value)})"
            for value in values
        )
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} ADD IF NOT EXISTS {partition_specs}"
        )

    def rename(self, table: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} RENAME TO {self.qualified(new_name)}"
        )

    def detach(self, table: str, location: str) -> None:
        """Drop ``table`` from the catalog if it was registered for ``location``. Its files are not deleted."""
        if self.names(table, location):
            self.spark.sql(f"DROP TABLE {self.qualified(table)}")


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` for SQL queries in this session. No rows are materialized."""
    df.createOrReplaceTempView(name)
    return df
