"""Every job with reference SQL returns the same rows as DuckDB over the same tables.

Runs on the smallest scale and on the copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest
from compare import diff
from conftest import data_root, duck_for

from funnelkit.plans.catalog import JOBS
from funnelkit.plans.reference_sql import reference_queries

REFERENCE = reference_queries()
NAMES = sorted(REFERENCE)


def test_every_reference_has_a_job():
    assert set(REFERENCE) <= set(JOBS)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request):
    root = data_root(request.param)
    return root, duck_for(root)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, dataset, name):
    root, con = dataset
    result = JOBS[name](spark, root)
    rows = result.collect()
    ref = con.execute(REFERENCE[name])
    ref_cols = [d[0] for d in ref.description]
    ref_rows = [dict(zip(ref_cols, r)) for r in ref.fetchall()]
    assert set(result.columns) <= set(ref_cols)
    problems = diff(rows, ref_rows, result.columns)
    assert not problems, "\n".join(problems)
