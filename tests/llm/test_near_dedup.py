"""Near-duplicate groups against a comparison of all pairs; texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

import corpus_pipeline
from tillroll.llm import components, near_dedup

SCHEMA = "doc_id long, text string, component_id string"


def plain_set(text: str | None) -> frozenset:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words \
        else frozenset()


def plain_groups(rows: list[tuple]) -> dict:
    sets = {doc_id: plain_set(text) for doc_id, text in rows}
    group = {doc_id: doc_id for doc_id in sets}
    for a in sorted(sets):
        for b in sets:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), g) for d, g in group.items()}


def copies(rng: random.Random) -> list[tuple]:
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    texts = []
    for size in (1, 1, 1, 2, 3, 60):
        base = [word() for _ in range(rng.choice([60, 150, 300]))]
        for _ in range(size):
            own = list(base)
            for _ in range(rng.randint(0, 5)):
                own[rng.randrange(len(own))] = word()
            texts.append(" ".join(own))
    shared = " ".join(word() for _ in range(12))
    texts += [f"{shared} {' '.join(word() for _ in range(40))}" for _ in range(60)]
    texts += ["", None, " \n", "one", "One", "one two", "a b c d e", "A\tb c\nd e", "a b c d", texts[7]]
    rng.shuffle(texts)
    return list(enumerate(texts, start=10))


def found(spark, rows: list[tuple]) -> dict:
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    got = near_dedup.group_near_duplicates(df).collect()
    assert len(got) == len(rows)
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got}


def test_against_all_pairs(spark):
    rows = copies(random.Random(6))
    expected = plain_groups(rows)
    assert found(spark, rows) == expected
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    kept = near_dedup.keep_one_per_group(df)
    assert kept.columns == df.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({g for _, g in expected.values()})


def test_crowded_nodes_branch_again(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_DOCUMENTS", 25)
    rows = copies(random.Random(8))
    got, expected = found(spark, rows), plain_groups(rows)
    right = sum(got[d] == expected[d] for d in expected)
    assert right >= 0.97 * len(rows)


def test_crowded_nodes_of_copies_that_sketches_cannot_part(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_DOCUMENTS", 12)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(4_000)]
    rows = []
    for i in range(60):
        own = list(base)
        own[rng.randrange(len(own))] = f"other{i}"
        rows.append((i, " ".join(own)))
    assert found(spark, rows) == plain_groups(rows)


def test_crowded_nodes_keep_links_in_steps(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_DOCUMENTS", 12)
    words = [f"w{i}" for i in range(700)]
    rows = [(i, " ".join(words[5 * i:5 * i + 300])) for i in range(80)]
    rows += [(100 + i, " ".join(f"{i}v{j}" for j in range(40))) for i in range(3)]
    assert found(spark, rows) == plain_groups(rows)


def test_training_data_keeps_no_copies_four_fifths_alike(spark):
    words = [f"w{i}" for i in range(100)]
    changed = [f"x{i}" if i in (30, 60) else w for i, w in enumerate(words)]
    rows = [(1, " ".join(words)), (2, " ".join(changed))]
    assert {g for _, g in found(spark, rows).values()} == {1, 2}
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, df, "")
    assert [r["doc_id"] for r in kept.collect()] == [1]


def test_repeated_rows_and_missing_ids(spark):
    text = "a b c d e f g h i j k l m n"
    df = spark.createDataFrame([(5, text, ""), (5, text, ""), (None, text, ""), (3, text, ""),
                                (7, "z", "")], SCHEMA)
    got = near_dedup.group_near_duplicates(df).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in got) == [
        (0, 0), (3, 3), (5, 3), (5, 3), (7, 7)]
    assert near_dedup.group_near_duplicates(df.where("false")).count() == 0


@pytest.mark.parametrize("n", [2, 40])
def test_components_of_a_path(spark, n):
    edges = [(i, i + 1) for i in range(n)] + [(100, 100), (200, 150), (150, 170)]
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == {
        **{i: 0 for i in range(1, n + 1)}, 200: 150, 170: 150}
