"""Folders and tables that live only while an operator works."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import ensure_checkpoint_dir, run_dir


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """The path of a new folder in the shared folder.

    Steps that read from it start from files that outlast any executor.  What was written there goes at
    the end, so what leaves the block must not depend on it any more.
    """
    ensure_checkpoint_dir(spark)
    path = run_dir(spark, name)
    try:
        yield path
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def scratch_tables(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that writes a DataFrame to a scratch folder and reads it back."""
    with scratch_folder(spark, name) as root:
        tables = 0

        def keep(table: DataFrame) -> DataFrame:
            nonlocal tables
            tables += 1
            path = f"{root}/{tables}"
            table.write.option("compression", "zstd").parquet(path)
            return spark.read.schema(table.schema).parquet(path)

        yield keep
