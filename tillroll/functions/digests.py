"""Short stand-ins for wide grouping keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes that stand for the values of ``columns`` when rows are grouped.

    Equal rows have equal digests, with nulls equal to each other only. Among a billion
    different rows, the chance that any two share both hashes is about one in 10^21.
    The hashes skip nulls, so which columns are null is hashed as well.
    """
    parts = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return [F.xxhash64(*parts).alias("_digest_1"),
            F.xxhash64(F.lit("second"), *reversed(parts)).alias("_digest_2")]
