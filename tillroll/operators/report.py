"""Nested report documents assembled from small result tables.

Every section is a table whose size is bounded by a label set (segments,
offsets, strategies, metrics, country groups, a top-k list), so collecting a
section into one array keeps each document row small. Unbounded detail, such
as the lines behind a profile, is stored as a table beside the document and
only summarised inside it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def section_array(df: DataFrame, name: str, order: Sequence[str] = ()) -> DataFrame:
    """One row holding ``df`` as an array of structs, sorted by ``order`` columns."""
    cols = list(order) + [c for c in df.columns if c not in order]
    arr = F.sort_array(F.collect_list(F.struct(*cols)))
    return df.agg(F.coalesce(arr, F.array()).alias(name))


def section_struct(df: DataFrame, name: str) -> DataFrame:
    """One row holding the single row of ``df`` as a struct."""
    return df.select(F.struct(*df.columns).alias(name))


def assemble(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Cross-join one-row sections into one document row."""
    doc = None
    for frame in sections.values():
        doc = frame if doc is None else doc.crossJoin(frame)
    return doc


def write_document(doc: DataFrame, path: str) -> str:
    """Write the one-row document as JSON, replacing an earlier one."""
    doc.coalesce(1).write.mode("overwrite").json(path)
    return path
