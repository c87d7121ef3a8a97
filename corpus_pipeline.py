"""Training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, folder of tables)`` and returns a DataFrame,
which is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.common import read_table, shuffle_partitions
from cartwright.llm.decontamination import drop_contaminated
from cartwright.llm.mixing import in_mixed_order, tempered_weights
from cartwright.llm.quality import drop_low_quality
from cartwright.llm.sharding import ATOMS, assign_shards
from cartwright.llm.simhash import drop_near_copies
from cartwright.session import new_work_dir

SHARDS = 16


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return drop_low_quality(docs, read_table(spark, folder, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_copies(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, in an order that mixes the sources by weight."""
    return in_mixed_order(docs, tempered_weights(docs), shuffle_partitions(spark))


def cut_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mixed order cut into shards, with ``size``, ``shard`` and ``slot``.

    The order is that of the files the mixture was written to and of the rows
    in them; a task that wrote several files numbered them. Documents that lie
    in no file keep the order of their partitions. Texts are distinct by now, so
    any row may begin a shard.
    """
    rows = docs.count()
    if docs.inputFiles():
        name, row = F.col("_metadata.file_name"), F.col("_metadata.row_index")
        part, file = (
            F.coalesce(F.try_to_number(F.regexp_extract(name, number, 1), F.lit("9" * 9)), F.lit(0))
            for number in (r"part-(\d+)", r"-c(\d+)\."))
    else:
        place = F.monotonically_increasing_id()
        part, file, row = F.shiftright(place, 33), F.lit(0), place.bitwiseAND((1 << 33) - 1)
    atom = (F.shiftleft(part.cast("long"), 42) + F.shiftleft(file.cast("long"), 20)
            + F.floor(row / (rows // ATOMS + 1)))
    placed = docs.select("*", atom.alias("_place"), row.alias("_row"))
    return assign_shards(placed, SHARDS, atom=F.col("_place"), order=[F.col("_row")]).drop(
        "_place", "_row")


STAGES = [
    ("quality", keep_good),
    ("near_copies", keep_distinct),
    ("benchmark", keep_clean),
    ("mixture", mix_sources),
    ("shards", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stages applied to ``documents``; each result lies in a new folder of
    the session's shared work folder."""
    docs, out = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
