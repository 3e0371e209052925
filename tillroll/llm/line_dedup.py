"""Removal of passages that repeat across a corpus, found as windows of three lines.

Every three consecutive lines with text form a window. Of equal windows anywhere
in the corpus the first stays (by document id, then position) and the lines of
all later ones go. Overlapping windows merge, so a long passage goes as a whole,
and each distinct line survives where it occurs first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def line_windows(texts: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """Windows of ``texts`` (document, text): document, start, end (line numbers) and digest.

    Lines count without white space at their ends, and blank lines are passed
    over. Texts with fewer lines have no window.
    """
    numbered = F.transform(_lines(F.col("text")), lambda line, i: F.struct(
        i.alias("at"), F.regexp_replace(line, r"^\s+|\s+$", "").alias("line")))
    filled = texts.select("document", F.filter(numbered, lambda x: x["line"] != "").alias("lines"))
    starts = F.sequence(F.lit(1), F.size("lines") - size + 1)
    window = F.slice("lines", F.col("first"), size)
    return (filled.where(F.size("lines") >= size)
            .select("document", "lines", F.explode(starts).alias("first"))
            .select("document", window.alias("window"))
            .select("document", F.col("window")[0]["at"].alias("start"),
                    F.col("window")[size - 1]["at"].alias("end"),
                    F.unhex(F.md5(F.array_join("window.line", "\n").cast("binary")))
                    .alias("digest")))


def later_occurrences(windows: DataFrame) -> DataFrame:
    """The windows that equal an earlier one: document, start and end."""
    place = F.struct("document", "start")
    first = (windows.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("digest", "first"))
    return (windows.join(first, "digest").where(place > F.col("first"))
            .select("document", "start", "end"))


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """All rows and columns of ``documents``, with later occurrences cut out of ``text``.

    Adds n_lines and n_removed; columns of these names are replaced. Only doc_id
    and text decide. Rows with equal id and text count as one document, so they
    come out equal. A null text stays null, with no lines. A text that repeats
    earlier documents entirely becomes empty.
    """
    document = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    texts = documents.select(document.alias("document"), "text").where("text is not null")
    removed = (later_occurrences(line_windows(texts)).groupBy("document")
               .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
               .select(F.col("document.doc_id").alias("id"), "document.text_hash", "spans"))
    rows = documents.select(F.struct(*documents.columns).alias("row"),
                            F.xxhash64("text").alias("hash"))
    joined = rows.join(removed, F.col("row.doc_id").eqNullSafe(F.col("id"))
                       & (F.col("hash") == F.col("text_hash")), "left")
    lines = _lines(F.col("row.text"))
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["end"])))
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered)
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n"))
    count = lambda n: F.coalesce(n, F.lit(0)).cast("bigint")
    others = [F.col("row")[c].alias(c) for c in documents.columns
              if c not in ("text", "n_lines", "n_removed")]
    found = joined.select(
        *others, text.alias("text"),
        count(F.when(F.col("row.text").isNotNull(), F.size(lines))).alias("n_lines"),
        count(F.when(F.col("spans").isNotNull(), F.size(F.array_distinct(covered))))
        .alias("n_removed"))
    added = [c for c in ("n_lines", "n_removed") if c not in documents.columns]
    return found.select(*documents.columns, *added)
