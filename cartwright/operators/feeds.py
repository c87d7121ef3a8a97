"""Profiling of the change feeds before they are applied."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions.scan import DEFAULT_CHUNK_WIDTH, chunk_of, min_after

# Each feed, the key it changes, and the table and column holding known keys.
FEED_KEYS = (
    ("order_changes", "order_id", "shop_orders", "order_id"),
    ("payment_changes", "payment_det_id", "payment_details", "payment_det_id"),
    ("discount_changes", "discount_id", "discounts", "discount_id"),
)


def profile_feed(feed: str, changes: DataFrame, key: str, parent: DataFrame,
                 parent_key: str, width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """One row per distinct ``seq``: how many stored copies it has, whether
    its key exists, and whether it arrived late -- after a higher ``seq`` of
    the same key had already been received."""
    per_seq = changes.groupBy("seq").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.min(key).alias("_key"),
        F.min("received_at").alias("_received"),
    )
    # The running minimum comes first and the key lookup works per chunk, so the
    # changes of a busy key never meet in one task.
    later = min_after(per_seq, ["_key"], "seq", {"_recv": F.col("_received")}, width).withColumn(
        "_part", chunk_of("seq", width))
    known = (
        later.select("_key", "_part").distinct()
        .join(parent.select(F.col(parent_key).alias("_key")), "_key", "left_semi")
        .withColumn("_known", F.lit(True))
    )
    later = later.join(known, ["_key", "_part"], "left")
    return later.select(
        F.lit(feed).alias("feed"), "seq", "n_copies",
        F.coalesce(F.col("_known"), F.lit(False)).alias("key_known"),
        F.coalesce(F.col("_recv_after") < F.col("_received"), F.lit(False)).alias("late"),
    )


def validate_change_feeds(db: Mapping[str, DataFrame],
                          width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Profiles of the three change feeds, one row per feed and seq."""
    frames = [
        profile_feed(feed, db[feed], key, db[parent], parent_key, width)
        for feed, key, parent, parent_key in FEED_KEYS
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
