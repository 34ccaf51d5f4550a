"""Memory that a task leaves with its Python worker."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from areastats.llm import near_duplicates, worker_memory


def test_memory_goes_back_when_a_task_ends(monkeypatch):
    freed = []
    monkeypatch.setattr(worker_memory, "free_memory", lambda: freed.append(True))
    # Made-up texts.
    batch = pa.record_batch({"doc_id": [1, 2], "text": ["one two three four five six", None]})
    run = worker_memory.releasing(near_duplicates._signer(100, 5))
    assert sum(b.num_rows for b in run(iter([batch, batch]))) == 4
    assert freed == [True]


def test_memory_of_arrays_goes_back():
    def held() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * 4096

    large = np.ones(3_900_000)
    del large  # from now on the C library keeps freed arrays of up to this size
    arrays = [np.ones(300_000) for _ in range(40)]
    last = np.ones(10_000)
    del arrays
    before = held()
    worker_memory.free_memory()
    assert before - held() > 50e6 and last.all()


def test_texts_pass_one_python_step_for_their_language(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    # Made-up texts.
    docs = spark.range(40).selectExpr("id as doc_id", "concat('some words ', id) as text", "if(id % 9 = 0, null, 'aa') as lang")
    plan = pipeline.language(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_long_texts_reach_workers_in_small_batches(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    own = spark.newSession()
    # Made-up texts, 20 MB in all.
    docs = own.range(0, 2000, 1, 1).selectExpr("id as doc_id", "repeat('word ', 2000) as text")
    pipeline.pack(own, docs, "")
    sizes = docs.mapInArrow(lambda batches: (pa.record_batch({"size": [b.nbytes]}) for b in batches), "size long").collect()
    assert len(sizes) > 1 and max(r["size"] for r in sizes) < 5 << 20
    # A limit that the session sets stays.
    own.conf.set(worker_memory.BATCH_BYTES_CONF, "1m")
    worker_memory.bound_batches(own)
    assert own.conf.get(worker_memory.BATCH_BYTES_CONF) == "1m"
