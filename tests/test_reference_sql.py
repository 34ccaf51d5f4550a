"""Every job with a reference statement returns the statement's rows, on two feed folders."""

from __future__ import annotations

import pytest

from areastats.plans import jobs as J
from areastats.plans import queries as Q
from areastats.plans.reference_sql import reference_sql
from compare import assert_same_rows, duckdb_rows

STATEMENTS = reference_sql()
# Jobs built on stand-in files live beside the entry points, not in the library.
JOBS = {n: getattr(J, n, None) or getattr(Q, n, None) for n in STATEMENTS}
NAMES = sorted(n for n, f in JOBS.items() if f is not None)


def _check(spark, folder: str, name: str) -> None:
    result = JOBS[name](spark, folder)
    rows = [tuple(r) for r in result.collect()]
    ref_names, ref_rows = duckdb_rows(folder, STATEMENTS[name])
    assert_same_rows(result.columns, rows, ref_names, ref_rows)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_on_sample(spark, sf_small, name):
    _check(spark, sf_small, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)
