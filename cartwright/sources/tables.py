"""Typed reads of the shop tables and change feeds.

Each table is read with its declared schema. A file whose columns or types
differ from the declaration fails the read instead of being coerced, so a
wrong upstream export cannot slip into the reports.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.schema import FEEDS, SCHEMAS, SHOP_TABLES


class SchemaMismatch(ValueError):
    """A stored table does not carry its declared columns and types."""


def table_path(base: str, name: str) -> str:
    """Location of one table under a folder of ``{name}.parquet`` tables."""
    return os.path.join(base, f"{name}.parquet")


def check_schema(name: str, df: DataFrame) -> None:
    """Raise :class:`SchemaMismatch` unless ``df`` holds every declared column
    of ``name`` with its declared type."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in SCHEMAS[name].fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with its declared column names and types.

    The file's own footer schema is compared with the declaration first (a
    metadata-only read), then the data is scanned with the declared schema so
    that no inference happens and only the declared columns are projected.
    """
    path = table_path(base, name)
    check_schema(name, spark.read.parquet(path))
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def _missing_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Declared columns that the footer of each file ``path`` lacks; null where
    only Spark can open the file."""
    for batch in batches:
        missing = []
        for path, table in zip(*(column.to_pylist() for column in batch.columns)):
            try:
                system, name = fs.FileSystem.from_uri(path)
            except (OSError, pa.ArrowInvalid):
                missing.append(None)
                continue
            with system.open_input_file(name) as file:
                stored = parquet.read_schema(file).names
            missing.append([c for c in SCHEMAS[table].fieldNames() if c not in stored])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(missing, pa.list_(pa.string()))], ["path", "table", "missing"])


def check_part_files(spark: SparkSession, base: str, names: Iterable[str]) -> None:
    """Raise :class:`SchemaMismatch` unless every part file of every table holds
    all declared columns with their declared types.

    Merged footers show a column of another type, but not one that some files
    lack. So a second job lists all files, without their content, and reads the
    footer of each in a task.
    """
    for name in names:
        check_schema(name, spark.read.option("mergeSchema", True).parquet(table_path(base, name)))
    files = reduce(DataFrame.unionByName, (
        spark.read.format("binaryFile").load(table_path(base, name)).select(
            "path", F.lit(name).alias("table")) for name in names))
    footers = files.mapInArrow(
        _missing_columns, "path string, table string, missing array<string>")
    for row in footers.where("missing IS NULL OR size(missing) > 0").toLocalIterator():
        if row["missing"]:
            raise SchemaMismatch(f"{row['path']}: missing column {', '.join(row['missing'])}")
        check_schema(row["table"], spark.read.parquet(row["path"]))


def load_tables(
    spark: SparkSession, base: str, names: Iterable[str] | None = None,
    register: bool = True,
) -> dict[str, DataFrame]:
    """Read the shop tables (and feeds) under ``base`` into a name -> DataFrame
    bundle, registering each as a temporary view under its own name."""
    names = tuple(names) if names is not None else SHOP_TABLES + FEEDS
    db = {}
    for name in names:
        df = read_table(spark, base, name)
        if register:
            df.createOrReplaceTempView(name)
        db[name] = df
    return db


def table_row_counts(db: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``n_rows`` (repeated rows included).

    Each count is a global aggregate over one scan; the union keeps them in a
    single job.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )
        for name, df in db.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def load_shop_tables(spark: SparkSession, base: str) -> DataFrame:
    """Read the twelve shop tables and feeds with their declared schemas,
    register them as views and report their row counts. A part file that lacks
    a declared column, or has another type in one, fails the job."""
    check_part_files(spark, base, SHOP_TABLES + FEEDS)
    return table_row_counts(load_tables(spark, base))
