"""Benchmark decontamination: exact search for benchmark windows in all documents.

A window is ``WINDOW`` consecutive words of a benchmark item, or the whole item
if it is shorter. A document contains a window only if it contains every
shingle (short run of words) of it, so one shingle is enough to find all
candidates: the one that is rarest in the documents. Documents are joined with
these shingles alone. A match fixes where the window would start, which must
lie inside the document, and the words there are compared exactly.

Windows are broadcast in blocks of bounded size; a larger benchmark only means
more blocks. Documents are never shuffled with their text. Everything is built
from Spark column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import ascii_lower
from tillroll.plans.stages import materialize

WINDOW = 10
SHINGLE = 3
# Windows broadcast at once, about 300 bytes each.
BLOCK_WINDOWS = 100_000

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """Runs of digits, letters a-z after lower-casing A-Z, and characters beyond ASCII."""
    return F.coalesce(F.array_remove(F.split(ascii_lower(text), _BETWEEN_WORDS), ""),
                      F.array().cast("array<string>"))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows: item_id, window (array of words). Items without a word have none."""
    items = benchmark.select("item_id", plain_words(F.col("text")).alias("words")) \
        .where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (items.select("item_id", "words", F.explode(starts).alias("start"))
            .select("item_id", F.slice("words", F.col("start"), window).alias("window"))
            .distinct())


def _shingle_at(words: str, place: Column, width: int) -> list[Column]:
    """The words of a shingle from ``place`` (from 0); null beyond the end."""
    return [F.get(F.col(words), place + i) for i in range(width)]


def _positions(documents: DataFrame) -> DataFrame:
    """A row for each word position; the words array stays a reference, it isn't copied."""
    return documents.select(
        "document", "words", F.posexplode_outer("words").alias("at", "word"))


def rarest_shingles(windows: DataFrame, positions: DataFrame, width: int) -> DataFrame:
    """Each window with its rarest shingle of ``width`` words: columns k0.. and its offset."""
    keys = [f"k{i}" for i in range(width)]
    shingles = windows.select(
        "item_id", "window",
        F.explode(F.sequence(F.lit(0), F.size("window") - width)).alias("offset")) \
        .select("item_id", "window", "offset", *(
            k.alias(name) for name, k in zip(keys, _shingle_at("window", F.col("offset"), width))))
    wanted = F.broadcast(shingles.select(*keys).distinct())
    here = _shingle_at("words", F.col("at"), width)
    match = [wanted[k] == h for k, h in zip(keys, here)]
    counts = positions.join(wanted, match).groupBy(*keys).agg(F.count("*").alias("times"))
    found = shingles.join(counts, keys, "left")
    first = F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "offset", *keys))
    return (found.groupBy("item_id", "window").agg(first.alias("first"))
            .select("item_id", "window", "first.offset", *(f"first.{k}" for k in keys)))


def find_windows(documents: DataFrame, windows: DataFrame,
                 block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """All occurrences: document, item_id, start (word position from 0) and end.

    ``documents`` has document (any key) and words. ``windows`` comes from
    ``benchmark_windows``.
    """
    windows = materialize(windows.withColumn("width", F.least(F.size("window"), F.lit(SHINGLE))))
    sizes = {r["width"]: r["count"] for r in windows.groupBy("width").count().collect()}
    positions = _positions(documents)
    found = documents.sparkSession.createDataFrame(
        [], documents.select("document").schema).select(
        "document", F.lit(None).cast(windows.schema["item_id"].dataType).alias("item_id"),
        F.lit(0).alias("start"), F.lit(0).alias("end"))
    for width, size in sorted(sizes.items()):
        blocks = -(-size // block_windows)
        for block in range(blocks):
            part = windows.where((F.col("width") == width) & (
                F.pmod(F.xxhash64("item_id", "window"), F.lit(blocks)) == block))
            keyed = materialize(rarest_shingles(part, positions, width))
            found = found.unionByName(_occurrences(positions, keyed, width))
    return found


def _occurrences(positions: DataFrame, keyed: DataFrame, width: int) -> DataFrame:
    """Positions whose shingle and surrounding words equal a window's."""
    wanted = F.broadcast(keyed)
    start = F.col("at") - wanted["offset"]
    match = [wanted[f"k{i}"] == h
             for i, h in enumerate(_shingle_at("words", F.col("at"), width))]
    same = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size(wanted["window"])) \
        == wanted["window"]
    return positions.join(wanted, [*match, start >= 0, same]).select(
        "document", "item_id", start.alias("start"),
        (start + F.size("window")).alias("end"))


def contaminated_words(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per contaminated text: doc_id, text_hash, n_hit (words inside any window) and item_ids.

    Rows with equal id and text share one result. Texts without a window have no
    row, and nor have null texts. Other columns of the inputs are ignored.
    """
    texts = documents.select(
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document"),
        plain_words(F.col("text")).alias("words"))
    found = find_windows(texts, benchmark_windows(benchmark))
    grouped = found.groupBy("document").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("words"), F.lit(0).alias("until")),
        lambda s, x: F.struct(
            (s["words"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], s["until"])))
            .alias("words"),
            F.greatest(s["until"], x["end"]).alias("until")))
    return grouped.select("document.doc_id", "document.text_hash",
                          covered["words"].cast("bigint").alias("n_hit"), "item_ids")


def report_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every row of ``documents`` with n_words, n_hit, n_items, item_ids and contaminated."""
    hits = contaminated_words(documents, benchmark)
    counted = documents.select("doc_id", F.xxhash64("text").alias("text_hash"),
                               F.size(plain_words(F.col("text"))).cast("bigint").alias("n_words"))
    same = (counted["doc_id"].eqNullSafe(hits["doc_id"])
            & (counted["text_hash"] == hits["text_hash"]))
    items = F.coalesce(hits["item_ids"], F.array().cast("array<string>"))
    return counted.join(hits, same, "left").select(
        counted["doc_id"], "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"), items.alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose text holds no benchmark window, with all their columns."""
    hits = contaminated_words(documents, benchmark)
    same = (documents["doc_id"].eqNullSafe(hits["doc_id"])
            & (F.xxhash64(documents["text"]) == hits["text_hash"]))
    return documents.join(hits, same, "left_anti")
