"""A lazily read bundle of the shop tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from cartwright.schema import FEEDS, SHOP_TABLES
from cartwright.sources.tables import read_table


class Tables(Mapping[str, DataFrame]):
    """``name -> DataFrame`` over a folder of ``{name}.parquet`` tables.

    A table is read (with its declared schema) the first time it is asked
    for, and the same DataFrame is handed out afterwards, so every report of
    one job works from one read of each table.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SHOP_TABLES + FEEDS:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base, name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SHOP_TABLES + FEEDS)

    def __len__(self) -> int:
        return len(SHOP_TABLES + FEEDS)
