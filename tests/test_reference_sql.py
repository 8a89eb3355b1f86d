"""Every query with reference SQL returns the same rows as DuckDB over the same raw tables."""

import os

import pytest

from marketlake import oracle
from marketlake.plans import incremental, jobs, pipeline, sales

from .compare import duckdb_over, rows_equal


def job(name):
    for module in (jobs, pipeline, incremental, sales):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", oracle.query_names())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables under TEST_DATA_DIR")
    ref = duckdb_over(data_dir).execute(oracle.reference_sql(name)).fetchall()
    got = [tuple(r) for r in job(name)(spark, data_dir).collect()]
    if scale == "sf0.01" and name not in ("dq_hard_gate",):
        assert ref, f"{name}: an empty result matches trivially"
    ok, msg = rows_equal(got, ref)
    assert ok, f"{name} at {scale}: {msg}"
