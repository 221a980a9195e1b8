"""Register the warehouse in the Spark catalog as external tables and views."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

from gridmart.sources import storage
from gridmart.sources.batches import BatchTable
from gridmart.warehouse.views import VIEWS

# Marks the catalog entries that publishing may change.
_COMMENT = "gridmart warehouse"


def publish(
    spark: SparkSession, location: str, tables: Mapping[str, BatchTable], schema: str
) -> None:
    """Create or update the external tables and views in `schema`, without copying data.

    Partitions are not registered in the catalog, so it needs no update when a load adds new ones.
    Spark discovers them from the directory layout, and partition pruning still applies.
    """
    if not re.fullmatch(r"\w+", schema, re.ASCII):
        raise ValueError(
            f"A schema name holds only letters, digits and _, not {schema!r}."
        )
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    existing = {
        name
        for name in (*tables, *VIEWS)
        if spark.catalog.tableExists(f"{schema}.{name}")
    }
    for name in existing:
        if spark.catalog.getTable(f"{schema}.{name}").description != _COMMENT:
            raise ValueError(
                f"{schema}.{name} belongs to something else; use another schema."
            )
    for name, table in tables.items():
        table.create()
        escaped_path = re.sub(
            r"['\\]", r"\\\g<0>", storage.glob_paths(spark, table.folder)[0]
        )
        if name in existing:
            spark.sql(f"ALTER TABLE {schema}.{name} SET LOCATION '{escaped_path}'")
        else:
            spark.sql(
                f"CREATE TABLE {schema}.{name} ({table.stored_schema.toDDL()}) "
                f"USING parquet COMMENT '{_COMMENT}' LOCATION '{escaped_path}'"
            )
    for name, view in VIEWS.items():
        statement = view.spark_statement(schema)
        spark.sql(
            f"CREATE OR REPLACE VIEW {schema}.{name} COMMENT '{_COMMENT}' AS {statement}"
        )
        if schema == spark.catalog.currentDatabase():
            spark.catalog.dropTempView(name)
    if not storage.exists(spark, f"{location}/published/{schema}"):
        storage.write_text(spark, f"{location}/published/{schema}", "")


def refresh_table(spark: SparkSession, location: str, name: str) -> None:
    """Invalidate this session's cached file listing for a table in every published schema."""
    for marker in storage.glob_paths(spark, f"{location}/published/[^.]*"):
        if spark.catalog.tableExists(table := f"{marker.rpartition('/')[2]}.{name}"):
            spark.catalog.refreshTable(table)
