"""Captured pages checked against address lists as they stood at fetch time.

A list changes over time: a domain is added on one date and taken off on
another. Each entry becomes the interval in which it held. A capture is judged
by the intervals of its host and the host's parent domains that were open when
it was fetched, so a later change of a list never rewrites an older decision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Copies of a listed host's entries, over which the captures of a very
#: frequent host are spread.
SPREAD = 64


def host_of(url: Column) -> Column:
    """Lower-case host of an absolute URL, without port, user and final dot;
    null if there is none."""
    host = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:\\]+)", 1)
    return F.nullif(F.regexp_replace(host, r"\.+$", ""), F.lit(""))


def entry_intervals(entries: DataFrame) -> DataFrame:
    """``list, domain, valid_from, valid_to`` from dated changes ``list,
    domain, listed, changed_at``.

    ``valid_to`` is the first moment at which the entry no longer holds, null
    while it still does. Repeated additions make one interval. Of several
    changes at one time a removal wins. Entries with a null are passed over.
    """
    clean = (entries.na.drop(subset=["list", "domain", "listed", "changed_at"])
             .withColumn("domain", F.regexp_replace(F.lower(F.trim("domain")), r"^\.+|\.+$", ""))
             .groupBy("list", "domain", "changed_at").agg(F.min("listed").alias("listed")))
    in_time = Window.partitionBy("list", "domain").orderBy("changed_at")
    turns = (clean.withColumn("was", F.lag("listed", 1, False).over(in_time))
             .where("listed <> was"))
    return (turns.withColumn("valid_to", F.lead("changed_at").over(in_time)).where("listed")
            .select("list", "domain", F.col("changed_at").alias("valid_from"), "valid_to"))


def judge_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id",
                   url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """``id_col, host, time_col, listed_by, blocked`` for every capture.

    ``listed_by`` holds the sorted names of the lists with an entry for the
    host or a parent domain that was open at fetch time; ``blocked`` tells
    whether there is one. Captures without a host or a fetch time are on no
    list. Repeated captures give repeated rows; either table may be empty.
    """
    seen = captures.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), F.col(time_col))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = (seen.where("host IS NOT NULL").select("host").distinct()
             .select("host", F.explode(parents).alias("domain")))
    held = (hosts.join(entry_intervals(entries), "domain").groupBy("host")
            .agg(F.collect_list(F.struct("list", "valid_from", "valid_to")).alias("entries"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))))
    part = F.pmod(F.xxhash64(id_col), F.lit(SPREAD)).cast("int")
    joined = seen.withColumn("part", part).join(held, ["host", "part"], "left")
    open_then = F.filter("entries", lambda e: (e["valid_from"] <= F.col(time_col)) & (
        e["valid_to"].isNull() | (F.col(time_col) < e["valid_to"])))
    names = F.array_sort(F.array_distinct(F.transform(open_then, lambda e: e["list"])))
    return joined.select(
        id_col, "host", time_col,
        F.coalesce(names, F.array().cast("array<string>")).alias("listed_by"),
    ).withColumn("blocked", F.size("listed_by") > 0)
