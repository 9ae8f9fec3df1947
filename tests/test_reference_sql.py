"""Each report with reference SQL gives the same rows as DuckDB over the stored tables."""

import pytest

from footfall.jobs import occupancy, rainfall, warehouse
from footfall.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows, data_dir, duckdb_rows

JOBS = {
    name: getattr(mod, name)
    for mod in (occupancy, rainfall, warehouse)
    for name in dir(mod)
    if name in reference_sql()
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    ref = duckdb_rows(root, reference_sql()[name])
    assert_same_rows(JOBS[name](spark, root), ref)
