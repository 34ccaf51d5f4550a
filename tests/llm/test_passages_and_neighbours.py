"""Benchmark passages, hard negatives and conversation openings, against plain versions over all rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from areastats.llm import contamination
from areastats.llm.box_tree import BoxTree
from areastats.llm.contamination import find_contamination
from areastats.llm.hard_negatives import mine_hard_negatives
from areastats.llm.prefix_trie import SlotTable, prefix_trie
from made_up_texts import prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_contamination(text: str | None, items: list[tuple]) -> tuple:
    words, hit, found = plain_words(text), set(), set()
    for item, question in items:
        own = plain_words(question)
        for k in range(max(1, len(own) - 9) if own else 0):
            run = own[k : k + 10]
            for at in range(len(words) - len(run) + 1):
                if words[at : at + len(run)] == run:
                    hit.update(range(at, at + len(run)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found - {"None"})


ITEMS = [(1, prose(1, 30)), (2, prose(2, 12)), (10, "é Ñandú runs"), (3, "solo"), (4, None), (5, " .,"), (None, prose(3, 11)),
         (2, prose(4, 10)), (6, prose(1, 30)[60:]), (7, "x " * 15)]


@pytest.fixture(scope="module")
def leaked(spark):
    """Made-up texts that hold whole items, parts of them, or nearly one, between other words."""
    item = {i: t for i, t in reversed(ITEMS)}
    cut = item[1].split()
    texts = [
        item[1], f"ß {item[1].upper()}! {prose(8, 20)}", " ".join(cut[3:13]), " ".join(cut[3:12]), " ".join(cut[:12] + ["other"] + cut[12:20]),
        prose(9, 50) + "\n" + ", ".join(item[2].split()) + " solo", "É ñandú RUNS é ñandú runs", "a solo-solo b", prose(3, 11), "x " * 40, None, "", "...",
        prose(4, 10) + " " + item[2], " ".join(cut[20:]), prose(11, 20_000) + " " + item[1]]
    return [(i, t) for i, t in enumerate(texts)] + [(0, item[1]), (None, item[2])]


@pytest.mark.parametrize("part_bytes", [contamination.PART_BYTES, 100])
def test_benchmark_passages_match_plain_search(spark, leaked, monkeypatch, part_bytes):
    monkeypatch.setattr(contamination, "PART_BYTES", part_bytes)
    docs = spark.createDataFrame([(*r, "x") for r in leaked], "doc_id long, text string, N_WORDS string").repartition(2)
    found = find_contamination(docs, spark.createDataFrame(ITEMS, "item_id long, text string")).collect()
    got = [(r.doc_id, r.contamination.n_words, r.contamination.n_hit, r.contamination["items"]) for r in found]
    assert sorted(got, key=repr) == sorted(((i, *plain_contamination(t, ITEMS)) for i, t in leaked), key=repr)
    for row in found:
        hit = [plain_words(row.text[p.start : p.end]) for p in row.contamination.passages]
        assert [len(words) for words in hit] == [p.n_words for p in row.contamination.passages]
        assert all(words == plain_words(row.text)[p.first_word :][: p.n_words] for words, p in zip(hit, row.contamination.passages, strict=True))
        assert sum(map(len, hit)) == row.contamination.n_hit


def test_no_benchmark_or_no_documents(spark, docs, none):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert {r[0] for r in find_contamination(docs, empty).select("contamination.n_hit").collect()} == {0}
    assert find_contamination(none, spark.createDataFrame(ITEMS, "item_id long, text string")).count() == 0


def plain_hard_negatives(rows: list[tuple], every: int) -> list[tuple]:
    good = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for i, label, v in good:
        if i % every:
            continue
        ranked = sorted((-score(v, w), j, other) for j, other, w in good if j != i)
        for near, j, _ in [r for r in ranked if r[2] == label][:5]:
            far = [r for r in ranked if r[2] != label and 50 * -near <= 100 * -r[0] <= 95 * -near][:3]
            out += [(i, j, k + 1, n, -near, -s) for k, (s, n, _) in enumerate(far)]
    return sorted(out)


@pytest.mark.parametrize("dimensions", [1, 6])
def test_hard_negatives_match_all_pairs(spark, dimensions):
    draw = random.Random(dimensions)
    # Coarse components, so that many scores tie; one label has half of the rows.
    rows = [(i, [draw.randint(-3, 8) / 8 for _ in range(dimensions)], draw.choice([0, 0, 0, 1, 2, 3])) for i in range(-20, 600)]
    rows += [(700, None, 1), (710, [None] * dimensions, 1), (720, [float("nan")] * dimensions, 1), (730, [float("inf")] * dimensions, 0),
             (740, [0.5] * dimensions, None), (None, [0.5] * dimensions, 0), (750, [], 1), (760, [0.25], 2), (770, [0.5] * dimensions, 9), (5, [0.5], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    got = mine_hard_negatives(table.withColumn("score", F.lit("x")), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain_hard_negatives(rows, 10)
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert mine_hard_negatives(table, F.lit(None).cast("boolean")).count() == 0


def test_box_tree_bounds_hold_and_pass_over_boxes():
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 4)) * 100
    vectors = np.floor(np.repeat(centres, 200, axis=0) + draw.normal(size=(2400, 4)))
    tree = BoxTree.build(np.arange(2400), np.zeros(2400, np.int64), vectors)
    below, above = tree._bounds(vectors[:50], np.full((50, 1), -np.inf), np.full((50, 1), np.inf))
    scores = vectors[:50] @ tree.vectors.T
    leaf = np.arange(2400) // 64
    assert (below[:, leaf] <= scores).all() and (scores <= above[:, leaf]).all()
    _, limited = tree._bounds(vectors[:50], np.full((50, 1), scores.max()), np.full((50, 1), np.inf))
    assert np.isinf(limited).mean() > 0.5


def plain_trie(turns: list[tuple], others: list[int]) -> list[tuple]:
    talks = defaultdict(list, {i: [] for i in others})
    for i, turn, role, text in turns:
        if i is not None:
            talks[i].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {i: [t[2:] for t in sorted(own)] for i, own in talks.items()}
    members = defaultdict(list)
    for i in sorted(talks):
        for depth in range(len(talks[i]) + 1):
            members[tuple(talks[i][:depth])].append(i)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, own in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * words
    ends = lambda node: ",".join(str(i) for i in members[node] if len(talks[i]) == len(node))
    return sorted(((own[0], len(n), members[n[:-1]][0] if n else None, len(own), children[n], leaves[n], saved[n],
                    hashlib.sha256(ends(n).encode()).hexdigest()) for n, own in members.items()), key=repr)


def test_openings_match_plain_trie(spark):
    draw = random.Random(4)
    # Made-up turns of few texts, so that openings are shared; a third of the conversations are the same.
    says = ["hello there", "", "what is  it", None, "hello\tthere"]
    turns = [(i, t, draw.choice(["user", "assistant"]), draw.choice(says)) for i in range(200) for t in range(draw.randint(1, 5))]
    turns += [(i, t, "user", "same words") for i in range(1000, 1100) for t in range(3)]
    turns += [(300, None, "user", "first"), (300, 0, "user", "second"), (301, 4, None, None), (302, 1, "", ""), (None, 1, "user", "lost"),
              (303, 1, "ab", "c"), (304, 1, "a", "bc"), (305, 1, "user", "again"), (305, 1, "user", "again"), (-7, 2, "user", "x " * 5000)]
    table = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, DEPTH int").repartition(3)
    others = spark.createDataFrame([(5,), (400,), (401,), (None,)], "conv_id long")
    assert sorted(map(tuple, prefix_trie(table, others).collect()), key=repr) == plain_trie(turns, [5, 400, 401])
    assert sorted(map(tuple, prefix_trie(table).collect()), key=repr) == plain_trie(turns, [])
    assert prefix_trie(table.limit(0)).count() == 0
    assert [tuple(r)[:6] for r in prefix_trie(table.limit(0), others).collect()] == [(5, 0, None, 3, 0, 1)]


def test_slots_tell_equal_half_digests_apart():
    a, b, depth = np.array([7, 7, 7, 8]), np.array([1, 2, 1, 1]), np.array([1, 1, 2, 1])
    table = SlotTable(a, b, depth)
    assert sorted(table.slots(a, b, depth)) == [0, 1, 2, 3]
    with pytest.raises(ValueError):
        table.slots(np.array([9]), np.array([9]), np.array([9]))
