"""Token ids, packing, token files and near duplicates, against round trips and brute force."""

from __future__ import annotations

import os
import tempfile
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from areastats.llm import near_duplicates as nd
from areastats.llm.components import connected_components
from areastats.llm.hashing import SLICE_BYTES, hash_shingles, hash_words
from areastats.llm.near_duplicates import near_duplicates
from areastats.llm.packing import balanced_windows, pack_documents
from areastats.llm.perfect_hash import PerfectHash
from areastats.llm.token_counts import add_count_trees, apply_edits
from areastats.llm.token_files import TokenShard, read_token_files, write_token_files
from areastats.llm.tokens import default_tokenizer
from made_up_texts import edited, prose


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs, texts, none):
    sets = [(i, shingles(t)) for i, t in texts]
    group = {i: i for i, _ in sets if i is not None}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if i is not None and j is not None and a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    wanted = sorted(((i, len(s), group.get(i), i is None or group[i] == i) for i, s in sets), key=repr)
    assert sorted(map(tuple, near_duplicates(docs).collect()), key=repr) == wanted
    assert near_duplicates(none).count() == 0


def test_large_buckets_lose_no_link(spark, monkeypatch):
    # Made-up pages on two templates: close copies, a drifting chain, and pages whose own half is too large.
    base, other = prose(1, 300), prose(2, 300)
    rows = [edited(base, i, 4) for i in range(300)] + [edited(other, i, 3) for i in range(60)]
    rows += [edited(base, i, 25 + i % 40) for i in range(100)]
    drifting = base
    for i in range(40):
        drifting = edited(drifting, 900 + i, 8)
        rows.append(drifting)
    sets = [shingles(t) for t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    sent, compare = [], nd._compare
    monkeypatch.setattr(nd, "BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(nd, "_compare", lambda docs, places, percent: sent.append(places.count()) or compare(docs, places, percent))
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert [r.component_id for r in nd.near_duplicates(docs).orderBy("doc_id").collect()] == group
    assert len(set(group)) > 10 and len(sent) == 2
    # Dealt out as all pairs of blocks, sets would be sent some twenty times for each of 20 bands.
    assert sum(sent) < 3 * 20 * len(rows)


def test_components_of_a_long_chain(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = links.union(spark.createDataFrame([(100, 99), (None, 3), (7, 7)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 99: 99, 100: 99}


def test_a_long_insertion_gets_leaves_of_its_own(spark, ids):
    text, new = prose(5, 100), prose(6, 5000)
    late = [(3000 + 40 * k, 5, "a few words") for k in range(20)]
    rows = [(text, [(200, 10, new), *late]), (" " * 100_000, [(50_000, 3, ""), (10, 0, new), *late]), (None, [(0, 0, new), (0, 10**6, "")])]
    rows = spark.createDataFrame(rows, "text string, edits array<struct<start: long, removed: long, inserted: string>>")
    found = apply_edits(add_count_trees(rows, default_tokenizer()), default_tokenizer()).collect()
    for row in found:
        now = row.text or ""
        for start, removed, inserted in row.edits:
            now = now[:start] + inserted + now[start + removed :]
        assert (row.n_tokens, row.n_chars) == (len(ids(now)) - 1, len(now))
        assert row.new_tree.chars[1] == len(now)
    # The first edit encodes the insertion and its block, each later one two blocks or three.
    longest = 33 * 9
    assert found[0].reencoded_chars < len(new) + 2 * longest + 20 * 3 * longest


def test_long_texts_are_hashed_in_pieces():
    text = prose(8, 150_000).encode()
    data = np.frombuffer(text * 16, np.uint8)
    bounds = np.array([0, 5, 5, len(text), len(data)])
    assert len(data) > 8 * SLICE_BYTES
    tracemalloc.start()
    words = hash_words(data, bounds)
    found, sets = hash_shingles(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 7 * len(data) + 100 * SLICE_BYTES
    assert [len(x) for x in np.split(words.hashes, words.bounds[1:-1])] == [len(data[a:b].tobytes().split()) for a, b in zip(bounds[:-1], bounds[1:])]
    short = hash_words(data[5 : len(text)], np.array([0, len(text) - 5]))
    assert (short.hashes == words.hashes[words.bounds[2] : words.bounds[3]]).all()
    assert (hash_shingles(short)[0] == found[sets[2] : sets[3]]).all()
    # Apart from runs over its seams, the text repeated has no other shingles than the text.
    once = hash_shingles(hash_words(data[: len(text)], np.array([0, len(text)])))[0]
    assert len(np.setdiff1d(found[sets[3] :], once)) <= 6


def test_every_id_is_packed_once(docs, texts, ids, none):
    pieces = pack_documents(docs, default_tokenizer()).collect()
    windows, lengths = defaultdict(list), defaultdict(int)
    whole = defaultdict(list)
    for i, text in texts:
        whole[i].append(ids(text))
    for p in pieces:
        windows[p.sequence_id].append((p.offset, p.length))
        lengths[p.doc_id] += p.length
        assert any(len(x) == p.doc_tokens and crc(x[p.start : p.start + p.length]) == p.ids_crc32 for x in whole[p.doc_id])
    assert lengths == {i: sum(map(len, x)) for i, x in whole.items()}
    for parts in windows.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert pack_documents(none, default_tokenizer()).count() == 0


def test_differencing_leaves_little_padding():
    sizes = np.random.default_rng(1).integers(1, 513, 2000)
    window, n = balanced_windows(sizes, 2048)
    assert np.bincount(window, sizes).max() <= 2048 and n <= 1.01 * sizes.sum() / 2048 + 1


def test_token_files_round_trip(docs, texts, ids, none):
    folder = "file://" + tempfile.mkdtemp(prefix="token-files-") + "/t"
    manifest = write_token_files(docs, folder, default_tokenizer())
    start, wanted = 0, []
    for i, text in sorted(texts, key=lambda r: (r[0] is not None, r[0] or 0)):
        wanted.append((i, start, len(ids(text)), crc(ids(text))))
        start += len(ids(text))
    assert sorted(map(tuple, read_token_files(manifest).collect()), key=lambda r: r[1]) == wanted
    row = manifest.where("2 between first_key and last_key").first()
    shard = TokenShard(row.path)
    assert [x.tolist() for x in shard.tokens(2)] == [ids(texts[2][1])] * 2
    assert shard.tokens(10**9) == []
    assert read_token_files(write_token_files(none, folder + "-none", default_tokenizer())).count() == 0


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 60, 50_000).astype(np.uint64))
    numbers = PerfectHash.build(keys).numbers(keys)
    assert (np.sort(numbers) == np.arange(len(keys))).all()
    assert len(PerfectHash.build(keys[:0]).numbers(keys[:3])) == 3


def test_counts_follow_edits(docs, texts, ids, none):
    edit = lambda at, cut, new: F.struct(at.cast("long").alias("start"), F.lit(cut).cast("long").alias("removed"), F.lit(new).alias("inserted"))
    n = F.coalesce(F.length("text"), F.lit(0))
    own = add_count_trees(docs, default_tokenizer()).withColumn("edits", F.array(edit(n / 2, 9, "new text, it'"), edit(F.lit(0), 3, ""), edit(n, 5, "s end")))
    for row in apply_edits(own.withColumn("_edited", F.lit("own")), default_tokenizer()).collect():
        assert row["_edited"] == "own"
        text = row.text or ""
        at = len(text) // 2
        text = text[:at] + "new text, it'" + text[at + 9 :]
        text = text[3:]
        text = text[: len(row.text or "")] + "s end" + text[len(row.text or "") + 5 :]
        assert (row.n_tokens_before, row.n_tokens, row.n_chars) == (len(ids(row.text)) - 1, len(ids(text)) - 1, len(text))
        assert row.new_tree.tokens[1] == row.n_tokens and row.reencoded_chars < 2000
    assert apply_edits(add_count_trees(none, default_tokenizer()).withColumn("edits", F.array(edit(F.lit(0), 1, ""))), default_tokenizer()).count() == 0


def test_pipeline_drops_copies_from_four_fifths_on(spark):
    base = prose(1, 200)
    close, far = edited(base, 1, 16), edited(base, 2, 24)
    alike = lambda a, b: len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
    assert 0.8 < alike(base, close) < 0.85 and alike(base, far) < 0.8 and alike(close, far) < 0.8
    own = spark.createDataFrame([(1, base), (2, close), (3, far)], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.near_dedup(spark, own, "").collect()} == {1, 3}


def test_pipeline_keeps_columns_and_one_of_each_group(spark, docs, none):
    folder = os.path.join(tempfile.mkdtemp(prefix="corpus-"), "c")
    table = docs.select("doc_id", "text", "lang", "source", "n_chars")
    table.write.parquet(f"{folder}/documents.parquet")
    # Columns that carry names the stages use themselves, or that need quoting.
    kept = spark.read.parquet(f"{folder}/documents.parquet").withColumns({"mix": F.lit("own"), "copy": F.lit(1), "a b-c": F.lit(2)})
    columns = kept.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == columns and kept.where("mix != 'own'").count() == 0
        if name == "near duplicates":
            left = {r.doc_id for r in kept.collect()}
            assert 20 in left and not left & {21, 22, 32, 25, 26, 33}
            assert set(range(20)) <= left
    assert corpus_pipeline.run(spark, folder).count() > 0
    none.select(table.columns).write.parquet(f"{folder}-none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{folder}-none").count() == 0
