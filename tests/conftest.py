import os

import duckdb
import pytest

from occspark.session import build_session

TABLES = ["occurrence", "verbatim", "verbatim_loaded", "multimedia", "dataset", "organization", "installation",
          "catalog_resource", "catalog_provider", "sync_ledger", "sidecar", "boundary", "download"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


def duck(root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def rows(pdf, cols=None):
    """Order-free comparable rows of a pandas frame (arrays as tuples, NaN as None)."""
    d = pdf[cols or list(pdf.columns)].copy()
    for c in d.columns:
        if str(d[c].dtype).startswith("datetime64"):
            s = d[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            d[c] = s.astype(str)
        d[c] = d[c].map(lambda v: bytes(v) if isinstance(v, bytearray) else tuple(v) if hasattr(v, "__len__") and not isinstance(v, (str, bytes)) else v)
    d = d.astype(object).where(d.notna(), None)
    return sorted(map(tuple, d.values.tolist()), key=repr)
