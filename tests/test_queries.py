"""Every job over the sf0.01 tables against its reference SQL run in DuckDB."""

import pytest
from occspark.plans import split

from .conftest import duck, rows


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_approx_distinct_taxa_within_five_percent(spark, sf001, con):
    from occspark.plans.taxa import approx_distinct_taxa_per_dataset
    got = {r["datasetKey"]: r["n_taxa_est"] for r in approx_distinct_taxa_per_dataset(spark, sf001).collect()}
    exact = dict(con.sql(
        "SELECT datasetKey, count(DISTINCT taxonKey) FROM occurrence WHERE coalesce(regexp_full_match(datasetKey, "
        "'[A-Za-z0-9]{8}-[A-Za-z0-9]{4}-[A-Za-z0-9]{4}-[A-Za-z0-9]{4}-[A-Za-z0-9]{12}'), false) GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, key
