"""Typed reads of the shop tables.

Every job binds its inputs to a fixed schema before any work starts, so a
renamed or retyped column fails at the scan instead of silently yielding
nulls further down the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoplens import schemas

_SCHEMAS = {
    **schemas.SHOP_SCHEMAS,
    "ad_log": schemas.AD_LOG,
    "blocked_user": schemas.BLOCKED_USER,
    "ad_dim": schemas.AD_DIM,
}


class SchemaMismatch(ValueError):
    """A source lacks a required column or holds it with an incompatible type."""


def bind_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: required columns in order, safe up-casts only.

    Columns beyond the schema are dropped.  A missing column, or one whose
    type cannot be up-cast without loss, raises :class:`SchemaMismatch`.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"missing required columns: {', '.join(missing)}")
    try:
        return df.to(schema)
    except Exception as exc:  # Spark raises AnalysisException subclasses here
        raise SchemaMismatch(str(exc).splitlines()[0]) from exc


CATALOG_PREFIX = "catalog:"


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` of a source lives.

    A folder holds it as ``<folder>/<name>.parquet``; a source written
    ``catalog:<database>`` names the managed table ``<database>.<name>``
    (see :func:`shoplens.sources.warehouse.load_shop_tables`), whose
    ``visit_action`` is partitioned by date so date bounds prune partitions.
    """
    if folder.startswith(CATALOG_PREFIX):
        return f"`{folder[len(CATALOG_PREFIX):]}`.`{name}`"
    return f"{folder.rstrip('/')}/{name}.parquet"


def _load(spark: SparkSession, location: str) -> DataFrame:
    if location.startswith("`"):
        return spark.read.table(location)
    return spark.read.parquet(location)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables from a folder of Parquet files or a database, schema-bound."""
    return bind_schema(_load(spark, table_path(folder, name)), _SCHEMAS[name])


def scan_typed_table(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    """Read a Parquet path or a catalog table and bind it to ``schema``."""
    if source.startswith("`") or ("/" not in source and not source.endswith(".parquet")):
        df = spark.read.table(source)
    else:
        df = spark.read.parquet(source)
    return bind_schema(df, schema)


def visit_actions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "visit_action")


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_profile")


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_catalog")


def city_dim(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "city_dim")


def ad_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ad_log")


def blocked_users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "blocked_user")


def registered_ads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ad_dim")
