"""Lines that occur more than once, found by one shuffle of short digests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.digests import row_digest

DIGEST = ("_digest_1", "_digest_2")


def repeated_keys(lines: DataFrame, key: Sequence[str], columns: Sequence[str],
                  value: Column | None = None) -> DataFrame:
    """One row per ``key`` that several lines share (nulls equal).

    ``key_rows`` counts its lines, ``copy_rows`` those of them that equal another one in
    all ``columns``, and ``extra_copies`` the same without the first of each. ``value``
    has to follow from the key; ``key_value`` is that of any of its lines.

    Lines are dealt over the tasks before they are grouped. Most are unique, so grouping
    them earlier would fill the memory of the tasks that read them and shorten nothing.
    """
    # Lines of one key are equal if their other columns are.
    rest = row_digest([c for c in columns if c not in key])[1].alias("_rest")
    dealt = lines.select(*row_digest(key), rest,
                         (F.lit(None) if value is None else value).alias("_value")).repartition(*DIGEST)
    copies = F.col("_copies")
    return (dealt.groupBy(*DIGEST, "_rest")
            .agg(F.count(F.lit(1)).alias("_copies"), F.first("_value").alias("_value"))
            .groupBy(*DIGEST)
            .agg(F.sum("_copies").alias("key_rows"),
                 F.sum(F.when(copies > 1, copies).otherwise(0)).alias("copy_rows"),
                 F.sum(copies - 1).alias("extra_copies"), F.first("_value").alias("key_value"))
            .where(F.col("key_rows") > 1).drop(*DIGEST))
