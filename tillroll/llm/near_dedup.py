"""Near-duplicate documents by a chosen-path set similarity join.

A document is its set of word shingles. Each of several independent trees sends
a document down the branch of its minwise token, so two documents of similarity
s take the same branch with probability s. A branch that still holds too many
documents branches again by further tokens, on average by 1 / similarity of them,
which keeps the expected number of branches that a similar pair shares at one.
Documents in a small node are compared exhaustively: first by sketch, which finds
clusters that may hold links, then on their full sets.

Branching cannot part copies that agree in nearly everything. So each crowded node
first links its documents to one of them, the pivot, and only those that are not
linked branch again. A node that branching hardly shrinks is dealt into blocks, and
every two blocks are compared as a small node of their own.

Within a cluster each document is compared with all that are not linked yet, so a
large group of copies yields one link per document, not one per pair. Documents
with equal sets are represented by one of them throughout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.language import text_blocks
from tillroll.plans.stages import materialize

SHINGLE_WORDS = 5
# Percentage of the union that two documents must share to be linked, unless a caller sets another.
LINK_PERCENT = 85
# A pair at the limit misses all first branches with probability 0.15 ** 8, below one in a million.
TREES = 8
SKETCH_TOKENS = 128
# A node is small, and is compared exhaustively, up to these totals.
NODE_DOCUMENTS = 4096
NODE_SHINGLES = 4_000_000
# Documents whose texts are compared with a pivot in one go.
PIVOT_BLOCK = 512
# A node that keeps more than this percentage of its documents in one branch is compared in blocks.
STUCK_PERCENT = 75
# Standard errors of the sketched similarity by which a pair may fall short before its sets decide.
SKETCH_SLACK = 4

_random = np.random.default_rng(17)
_TOKEN_FACTORS = _random.integers(1, 2**63, TREES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH_FACTORS = _random.integers(1, 2**31, SKETCH_TOKENS, dtype=np.uint32) * np.uint32(2) \
    + np.uint32(1)

SKETCH_TYPE = "n_shingles long, digest binary, tokens array<long>, sketch binary"


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def shingle_sets(texts: list[str], size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles.

    A-Z is lower-cased and words are separated by ASCII white space. A text with
    fewer words than a shingle has one shingle; without words, it has none.
    """
    for part in text_blocks(texts):
        words = [t.encode("utf-8", "surrogatepass").lower().split() for t in texts[part]]
        ends = np.cumsum([len(w) for w in words])
        flat = np.empty(ends[-1], dtype=object)
        flat[:] = [w for own in words for w in own]
        hashed = pd.util.hash_array(flat, categorize=True) if len(flat) else np.array([], np.uint64)
        rolling = np.zeros(max(len(hashed) - size + 1, 0), dtype=np.uint64)
        for i in range(size):
            rolling = _mix(rolling + hashed[i:i + len(rolling)])
        for own, end in zip(words, ends):
            if len(own) >= size:
                yield np.unique(rolling[end - len(own):end - size + 1])
            elif own:
                short = np.uint64(len(own))
                for value in hashed[end - len(own):end]:
                    short = _mix(np.array([short]) + value)[0]
                yield np.array([short])
            else:
                yield np.array([], np.uint64)


def _sketch(shingles: np.ndarray) -> tuple:
    """The fields of SKETCH_TYPE. Tokens pick first branches; the sketch estimates similarity."""
    if not len(shingles):
        return 0, None, None, None
    tokens = [int((shingles * factor).min() >> np.uint64(1)) for factor in _TOKEN_FACTORS]
    small = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SKETCH_TOKENS, 2**32 - 1, dtype=np.uint32)
    for start in range(0, len(small), 2048):
        block = small[start:start + 2048]
        least = np.minimum(least, (_SKETCH_FACTORS[:, None] * block).min(axis=1))
    folded = (least * np.uint32(0x85EBCA77) >> np.uint32(16)).astype("<u2")
    digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
    return len(shingles), digest, tokens, folded.tobytes()


def sketch_text(text: Column) -> Column:
    """Struct of SKETCH_TYPE for each text."""
    def sketch(texts: pd.Series) -> pd.DataFrame:
        names = [field.split()[0] for field in SKETCH_TYPE.split(", ")]
        return pd.DataFrame([_sketch(s) for s in shingle_sets(texts.tolist())], columns=names)

    return F.pandas_udf(sketch, SKETCH_TYPE)(text)


def _may_link(sizes: np.ndarray, size: int, percent: int) -> np.ndarray:
    """Whether sets of these sizes are near enough in size to be linked."""
    return 100 * np.minimum(sizes, size) >= percent * np.maximum(sizes, size)


def _spread(n: int, linked) -> Iterator[tuple[int, int, bool]]:
    """Visit n items link by link: item, the item it was reached from, whether it starts a cluster.

    ``linked(i, others)`` tells which of the items ``others`` are linked with i.
    """
    waiting = np.arange(n)
    while len(waiting):
        reached = [(int(waiting[0]), int(waiting[0]))]
        waiting = waiting[1:]
        first = True
        while reached:
            item, source = reached.pop()
            yield item, source, first
            first = False
            if len(waiting):
                hit = linked(item, waiting)
                reached.extend((int(i), item) for i in waiting[hit])
                waiting = waiting[~hit]


def sketched_clusters(ids: np.ndarray, sizes: np.ndarray, sketches: np.ndarray,
                      percent: int = LINK_PERCENT) -> list[np.ndarray]:
    """Groups of two or more documents that sketches connect."""
    table = np.frombuffer(b"".join(sketches), "<u2").reshape(len(ids), SKETCH_TOKENS)
    enough = _least_equal(percent / 100)
    near = lambda i, others: ((table[others] == table[i]).sum(axis=1) >= enough) \
        & _may_link(sizes[others], sizes[i], percent)
    clusters: list[list[int]] = []
    for item, _, first in _spread(len(ids), near):
        if first:
            clusters.append([])
        clusters[-1].append(item)
    return [np.unique(ids[c]) for c in clusters if len(c) > 1]


def confirmed_links(ids: np.ndarray, texts: list[str],
                    percent: int = LINK_PERCENT) -> list[tuple[int, int]]:
    """Links that connect all documents whose full sets are similar enough, directly or in steps."""
    sets = list(shingle_sets(texts))
    sizes = np.array([len(s) for s in sets])
    known, members = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    mark = np.zeros(len(known), dtype=np.int32)

    def similar(i: int, others: np.ndarray) -> np.ndarray:
        hit = _may_link(sizes[others], sizes[i], percent)
        near = others[hit]
        if len(near):
            mark[members[starts[i]:starts[i + 1]]] = 1
            place = np.concatenate([members[starts[j]:starts[j + 1]] for j in near])
            shared = np.add.reduceat(mark[place], np.cumsum(sizes[near]) - sizes[near])
            mark[members[starts[i]:starts[i + 1]]] = 0
            hit[hit] = 100 * shared >= percent * (sizes[near] + sizes[i] - shared)
        return hit

    return [(int(ids[source]), int(ids[item]))
            for item, source, first in _spread(len(ids), similar) if not first]


def _least_equal(share: float) -> float:
    """Equal sketch tokens that sets with this share of their union in common have at least."""
    return SKETCH_TOKENS * share - SKETCH_SLACK * np.sqrt(SKETCH_TOKENS * share * (1 - share))


def _sized(rows: DataFrame, *totals_kept: str) -> DataFrame:
    """``rows`` of nodes with two documents or more, and whether the node is large.

    ``totals_kept`` may add n, the number of its documents.
    """
    totals = rows.groupBy("node").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("all"))
    large = (F.col("n") > NODE_DOCUMENTS) | ((F.col("all") > NODE_SHINGLES) & (F.col("n") > 2))
    return rows.join(totals.where("n > 1").select("node", large.alias("large"), *totals_kept), "node")


def _branches(sets: DataFrame, texts: DataFrame,
              percent: int) -> tuple[DataFrame, DataFrame | None]:
    """Nodes small enough to compare (node and doc_id), and links found on the way (a and b)."""
    rows = sets.select("doc_id", "n_shingles", F.posexplode("tokens").alias("tree", "token")) \
        .select("doc_id", "n_shingles", F.xxhash64("tree", "token").alias("node"))
    small = links = None
    stuck = F.lit(False)
    while True:
        shared = materialize(_sized(materialize(rows)))
        done = shared.where(~F.col("large")).select("node", "doc_id")
        small = done if small is None else small.union(done)
        crowded = shared.where("large").drop("large")
        if crowded.isEmpty():
            return small, links
        compared = _compare_with_pivots(crowded, sets, texts, percent)
        found = compared.where("linked and doc_id <> pivot") \
            .select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")).distinct()
        links = found if links is None else links.union(found)
        rest = materialize(_sized(
            compared.where(~F.col("linked")).drop("pivot", "linked", "gap"), "n"))
        small = (small.union(_blocks_across(compared, percent))
                 .union(rest.where(~F.col("large")).select("node", "doc_id"))
                 .union(_pairs_of_blocks(rest.where(F.col("large") & stuck))))
        rows = _branch_again(rest.where(F.col("large") & ~stuck), sets, percent)
        stuck = 100 * F.col("n") > STUCK_PERCENT * F.col("crowd")


def _compare_with_pivots(crowded: DataFrame, sets: DataFrame, texts: DataFrame,
                         percent: int) -> DataFrame:
    """Compare the documents of each node with one of them, on their full sets.

    Adds to ``crowded`` the pivot, whether the document is linked with it (as the
    pivot itself is), and gap, the share of the union that the two do not have in
    common. Documents too far from the pivot to be linked with any that it is
    linked with have no gap; sketches tell them.
    """
    def may_matter(sketches: pd.Series, pivots: pd.Series) -> pd.Series:
        table = lambda s: np.frombuffer(b"".join(s), "<u2").reshape(len(s), SKETCH_TOKENS)
        equal = (table(sketches) == table(pivots)).sum(axis=1)
        return pd.Series(equal >= _least_equal(max(2 * percent / 100 - 1, 0)))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for pivot, ids, own in zip(batch["pivot"], batch["ids"], batch["texts"]):
                own = dict(zip(ids.tolist(), own))
                centre = next(shingle_sets([own.pop(pivot)]))
                for doc_id, members in zip(own, shingle_sets(list(own.values()))):
                    shared = len(np.intersect1d(centre, members, assume_unique=True))
                    union = len(centre) + len(members) - shared
                    found.append((pivot, doc_id, 100 * shared >= percent * union,
                                  1 - shared / union))
            yield pd.DataFrame(found, columns=["pivot", "doc_id", "linked", "gap"])

    # The same order everywhere gives nodes with much in common the same pivot.
    pivots = crowded.groupBy("node").agg(
        F.min(F.struct(F.xxhash64("doc_id"), "doc_id"))["doc_id"].alias("pivot"))
    placed = materialize(crowded.join(pivots, "node"))
    sketches = sets.select("doc_id", "n_shingles", "sketch")
    pairs = (placed.where("doc_id <> pivot").select("pivot", "doc_id").distinct()
             .join(sketches, "doc_id")
             .join(sketches.select(F.col("doc_id").alias("pivot"), F.col("sketch").alias("centre")),
                   "pivot"))
    near = materialize(pairs.where(F.pandas_udf(may_matter, "boolean")("sketch", "centre"))
                       .select("pivot", "doc_id", "n_shingles"))
    parts = near.groupBy("pivot").agg(F.ceil(F.greatest(
        F.count("*") / PIVOT_BLOCK, 4 * F.sum("n_shingles") / NODE_SHINGLES)).alias("parts"))
    dealt = near.join(parts, "pivot").select(
        "pivot", F.pmod(F.xxhash64("doc_id", F.lit(1)), "parts").alias("part"), "doc_id")
    blocks = dealt.union(dealt.select("pivot", "part", F.col("pivot").alias("doc_id")).distinct())
    # Stored, so that Spark knows its size and broadcasts it as long as it is small: then only
    # the texts that are compared move.
    wanted = materialize(blocks.join(sets.select("doc_id", "text_hash"), "doc_id"))
    read = texts.join(wanted, ["doc_id", "text_hash"])
    grouped = read.groupBy("pivot", "part").agg(F.collect_list(F.struct("doc_id", "text")).alias("m"))
    gaps = grouped.select("pivot", F.col("m.doc_id").alias("ids"), F.col("m.text").alias("texts")) \
        .mapInPandas(compare, "pivot long, doc_id long, linked boolean, gap double")
    return materialize(placed.join(gaps, ["pivot", "doc_id"], "left").withColumn(
        "linked", F.coalesce("linked", F.col("doc_id") == F.col("pivot"))))


def _n_blocks() -> Column:
    """Blocks to deal documents into, so that two blocks make a small node."""
    return F.ceil(2 * F.greatest(F.count("*") / NODE_DOCUMENTS,
                                 F.sum("n_shingles") / NODE_SHINGLES))


def _block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(2)), blocks)


def _blocks_across(compared: DataFrame, percent: int) -> DataFrame:
    """Small nodes that bring documents linked with a pivot together with those that are not.

    Gaps obey the triangle inequality, so only documents whose gaps differ by no
    more than that of a link can be linked.
    """
    reach = 1 - percent / 100 + 1e-9
    others = compared.where("doc_id <> pivot and gap is not null")
    edges = others.groupBy("node").agg(
        F.max(F.when(F.col("linked"), F.col("gap"))).alias("last_in"),
        F.min(F.when(~F.col("linked"), F.col("gap"))).alias("first_out"))
    facing = others.join(edges, "node").where(
        F.when(F.col("linked"), F.col("gap") >= F.col("first_out") - reach)
        .otherwise(F.col("gap") <= F.col("last_in") + reach))
    blocks = facing.groupBy("node", "linked").agg(_n_blocks().alias("blocks"))
    opposite = blocks.select("node", (~F.col("linked")).alias("linked"),
                             F.col("blocks").alias("facing"))
    dealt = facing.join(blocks, ["node", "linked"]).join(opposite, ["node", "linked"]).select(
        "node", "doc_id", "linked", _block("blocks").alias("own"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("facing") - 1)).alias("other"))
    side = lambda linked: F.when(F.col("linked") == linked, F.col("own")).otherwise(F.col("other"))
    return dealt.select(F.xxhash64("node", F.lit("across"), side(True), side(False)).alias("node"),
                        "doc_id")


def _pairs_of_blocks(rows: DataFrame) -> DataFrame:
    """Small nodes that together bring any two documents of a large node together."""
    blocks = rows.groupBy("node").agg(_n_blocks().alias("blocks"))
    dealt = rows.join(blocks, "node").select(
        "node", "doc_id", _block("blocks").alias("own"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    return dealt.where("own <> other").select(
        F.xxhash64("node", F.lit("pair"), F.least("own", "other"), F.greatest("own", "other"))
        .alias("node"), "doc_id")


def _branch_again(crowded: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Send the documents of crowded nodes on by the sketch tokens that each node chooses.

    Every node chooses one token, and a second one as often as makes the mean
    100 / ``percent``. ``crowd`` is the number of documents that the node had.
    """
    second = F.pmod(F.xxhash64("node", F.lit(2)), F.lit(percent)) < 100 - percent
    choice = lambda i: F.pmod(F.xxhash64("node", F.lit(i)), F.lit(SKETCH_TOKENS)).cast("int")
    chosen = F.explode(F.when(second, F.array(choice(0), choice(1))).otherwise(F.array(choice(0))))
    token = F.substring(F.col("sketch"), 2 * F.col("place") + 1, F.lit(2))
    return (crowded.join(sets.select("doc_id", "sketch"), "doc_id")
            .select("doc_id", "n_shingles", "node", "n", "sketch", chosen.alias("place"))
            .select("doc_id", "n_shingles", F.xxhash64("node", "place", token).alias("node"),
                    F.col("n").alias("crowd")))


def _candidate_clusters(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Distinct clusters of documents whose sketches are similar: cluster and doc_id."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [c for ids, sizes, sketches in zip(batch["ids"], batch["sizes"], batch["sketches"])
                     for c in sketched_clusters(ids, sizes, sketches, percent)]
            yield pd.DataFrame({"members": pd.Series(found, dtype=object)})

    members = nodes.join(sets.select("doc_id", "n_shingles", "sketch"), "doc_id")
    grouped = members.groupBy("node").agg(
        F.collect_list(F.struct("doc_id", "n_shingles", "sketch")).alias("m"))
    clusters = grouped.select(
        F.col("m.doc_id").alias("ids"), F.col("m.n_shingles").alias("sizes"),
        F.col("m.sketch").alias("sketches")).mapInPandas(compare, "members array<long>")
    return (clusters.where(F.size("members") > 1)
            .select(F.md5(F.array_join(F.transform("members", lambda i: i.cast("string")), ",")
                          .cast("binary")).alias("cluster"), "members")
            .dropDuplicates(["cluster"])
            .select("cluster", F.explode("members").alias("doc_id")))


def _confirm(clusters: DataFrame, sets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between documents of a cluster, decided on their whole texts: columns a and b."""
    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [link for ids, texts in zip(batch["ids"], batch["texts"])
                     for link in confirmed_links(ids, list(texts), percent)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    wanted = clusters.groupBy("doc_id").agg(F.collect_list("cluster").alias("clusters"))
    # Only ids and hashes meet all texts: they are small enough to broadcast for longest.
    chosen = materialize(wanted.select("doc_id").join(sets.select("doc_id", "text_hash"), "doc_id"))
    placed = (texts.join(chosen, ["doc_id", "text_hash"]).select("doc_id", "text").join(wanted, "doc_id")
              .select("doc_id", "text", F.explode("clusters").alias("c")))
    grouped = placed.groupBy("c").agg(F.collect_list(F.struct("doc_id", "text")).alias("m"))
    return grouped.select(F.col("m.doc_id").alias("ids"), F.col("m.text").alias("texts")) \
        .mapInPandas(confirm, "a long, b long")


def group_near_duplicates(documents: DataFrame, percent: int = LINK_PERCENT) -> DataFrame:
    """Group documents linked by similar sets: doc_id, text_hash, n_shingles and component_id.

    Linked sets share at least ``percent`` percent of their union, from 50 on.
    ``component_id`` is the smallest doc_id that links reach. One row per row of
    ``documents``, of which only doc_id and text are used. A document without
    words is linked with nothing. Ids should be unique: texts that share an id
    may be taken as one document. Rows without an id are linked with nothing and
    have a null component.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sketched = materialize(
        texts.select("doc_id", "text_hash", sketch_text(F.coalesce("text", F.lit(""))).alias("s"))
        .select("doc_id", "text_hash", "s.*"))
    sets = materialize(
        sketched.where("digest is not null and doc_id is not null").groupBy("digest")
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("first"),
             *(F.first(c).alias(c) for c in ("n_shingles", "tokens", "sketch")))
        .select("digest", "first.*", "n_shingles", "tokens", "sketch"))
    nodes, links = _branches(sets, texts, percent)
    clusters = materialize(_candidate_clusters(nodes, sets, percent))
    confirmed = _confirm(clusters, sets, texts, percent)
    groups = connected_components(confirmed if links is None else confirmed.union(links))
    component = sets.select("digest", F.col("doc_id").alias("node")).join(groups, "node", "left") \
        .select("digest", F.coalesce("component", "node").alias("component"))
    return sketched.join(component, "digest", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
        .alias("component_id"))


def keep_one_per_group(documents: DataFrame, percent: int = LINK_PERCENT) -> DataFrame:
    """The rows of ``documents`` that are the smallest doc_id of their group, with all columns.

    Rows without an id stay. So do all rows that share the smallest id. ``percent``
    is the limit of group_near_duplicates.
    """
    groups = group_near_duplicates(documents, percent)
    gone = groups.where("doc_id <> component_id").select(
        F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash")).distinct()
    same = (documents["doc_id"] == F.col("gone_id")) \
        & (F.xxhash64(documents["text"]) == F.col("gone_hash"))
    return documents.join(gone, same, "left_anti")
