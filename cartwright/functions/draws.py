"""Repeatable random draws.

``rand(seed)`` depends on how rows are split into partitions, so a retried or
re-planned task would draw different values. Every draw here is a hash of the
seed, the row's key and the name of the drawn column, so it depends on nothing
else: the same seed gives the same rows at any parallelism.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of a random upper-case alphanumeric string.
ALPHANUMERIC = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _hash(seed: int, key: Column | list[Column], name: str, *extra: Column) -> Column:
    keys = key if isinstance(key, list) else [key]
    return F.xxhash64(F.lit(seed), F.lit(name), *keys, *extra)


def uniform_int(seed: int, key: Column | list[Column], name: str, lo: int, hi: int) -> Column:
    """A whole number drawn uniformly from ``lo..hi`` (inclusive)."""
    return (F.pmod(_hash(seed, key, name), F.lit(hi - lo + 1)) + F.lit(lo)).cast("long")


def choice(seed: int, key: Column | list[Column], name: str, values: list[str]) -> Column:
    """One of ``values``, each equally likely."""
    i = uniform_int(seed, key, name, 1, len(values))
    return F.element_at(F.array(*[F.lit(v) for v in values]), i.cast("int"))


def random_string(seed: int, key: Column | list[Column], name: str, length: int,
                  alphabet: str = ALPHANUMERIC) -> Column:
    """A string of ``length`` characters drawn independently from ``alphabet``."""
    positions = F.sequence(F.lit(0), F.lit(length - 1))
    chars = F.transform(
        positions,
        lambda i: F.substring(
            F.lit(alphabet),
            (F.pmod(_hash(seed, key, name, i), F.lit(len(alphabet))) + 1).cast("int"),
            1,
        ),
    )
    return F.array_join(chars, "")


def digits_only(text: Column) -> Column:
    """The digits of ``text`` in order; NULL when there are none."""
    return F.nullif(F.regexp_replace(text, "[^0-9]", ""), F.lit(""))
