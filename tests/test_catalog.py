"""Catalog plans on the hand-worked catalog: A, B, C harvested; dr1->A, dr2->B, dr3->B, dr4->D."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from occspark.operators import catalog as cat

A, B, C, D = ("aaaaaaaa-0000-4000-8000-00000000000a", "bbbbbbbb-0000-4000-8000-00000000000b",
              "cccccccc-0000-4000-8000-00000000000z", "dddddddd-0000-4000-8000-00000000000d")
NOW = dt.datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def resources(spark):
    rows = [(u, g, f"n{u}", True, None, None, None, "identified", NOW, NOW)
            for u, g in [("dr1", A), ("dr2", B), ("dr3", B), ("dr4", D)]]
    return spark.createDataFrame(rows, "uid string, guid string, name string, gbifDataset boolean, "
                                       "provider_uid string, institution_uid string, collection_uid string, "
                                       "status string, dateCreated timestamp, lastUpdated timestamp")


@pytest.fixture(scope="module")
def keys(spark):
    return spark.createDataFrame([(A,), (B,), (C,)], "datasetKey string")


def test_resource_plan(spark, keys, resources):
    plan = {r["guid"]: (r["action"], r["uid"]) for r in
            cat.resource_plan(keys.withColumnRenamed("datasetKey", "guid"), resources).collect()}
    assert plan == {A: ("update", "dr1"), B: ("conflict", None), C: ("create", "dr5")}


def test_stale_and_delete(spark, keys, resources):
    assert [r["uid"] for r in cat.find_stale(resources, keys).collect()] == ["dr4"]
    plan, remaining = cat.delete_by_dataset(keys, resources)
    got = {r["datasetKey"]: (r["action"], r["uid"]) for r in plan.collect()}
    assert got == {A: ("delete", "dr1"), B: ("delete", "dr2"), C: ("not_found", None)}
    assert sorted(r["uid"] for r in remaining.collect()) == ["dr3", "dr4"]


def test_second_sync_creates_nothing(spark, keys, resources):
    plan = cat.resource_plan(keys.withColumnRenamed("datasetKey", "guid"), resources)
    records = keys.select(F.col("datasetKey").alias("guid"), F.lit("new name").alias("name"))
    after = cat.next_snapshot(resources, plan, records)
    assert after.count() == 5
    again = cat.resource_plan(keys.withColumnRenamed("datasetKey", "guid"), after)
    assert again.filter(F.col("action") == "create").count() == 0


def test_provider_plan_numbering(spark):
    providers = spark.createDataFrame([("dp2", "o1"), ("dp7", None), ("dp3", "o1")], "uid string, guid string")
    orgs = spark.createDataFrame([("o3",), ("o1",), ("o2",)], "guid string")
    plan = {r["guid"]: (r["action"], r["uid"]) for r in cat.provider_plan(orgs, providers).collect()}
    assert plan == {"o1": ("update", "dp2"), "o2": ("create", "dp8"), "o3": ("create", "dp9")}


def test_relink_resources(spark, resources):
    # dataset A is published by organization O1; B by O2; D is gone from the registry
    datasets = spark.createDataFrame([(A, "o1"), (B, "o2")], "key string, publishingOrganizationKey string")
    providers = spark.createDataFrame(
        [("dp1", "o1", NOW, NOW), ("dp3", "o1", NOW, NOW), ("dp2", "o2", NOW, NOW), ("dp9", None, NOW, NOW)],
        "uid string, guid string, dateCreated timestamp, lastUpdated timestamp")
    overrides = spark.createDataFrame(
        [("dr1", None, "in1", None), ("dr2", "dp9", None, "co7"), ("dr4", None, None, None),
         ("dr8", None, None, None)],
        "uid string, provider_uid string, institution_uid string, collection_uid string")
    plan = {r["uid"]: r.asDict() for r in
            cat.relink_resources(overrides, resources, providers, datasets).collect()}
    assert set(plan) == {"dr1", "dr2", "dr4", "dr8"}
    # no override: the publisher's lowest-numbered provider, refreshed since it is the publisher
    assert (plan["dr1"]["action"], plan["dr1"]["provider_uid"], plan["dr1"]["institution_uid"],
            plan["dr1"]["refresh_provider"]) == ("update", "dp1", "in1", True)
    # a named provider is linked as is and not overwritten with another publisher's details
    assert (plan["dr2"]["action"], plan["dr2"]["provider_uid"], plan["dr2"]["collection_uid"],
            plan["dr2"]["refresh_provider"]) == ("update", "dp9", "co7", False)
    assert (plan["dr4"]["action"], plan["dr4"]["reason"]) == ("skip", "unknown_dataset")
    assert (plan["dr8"]["action"], plan["dr8"]["reason"]) == ("skip", "unknown_resource")
    assert [f.name for f in cat.relink_resources(overrides, resources, providers, datasets).schema] == [
        "uid", "guid", "action", "reason", "provider_uid", "institution_uid", "collection_uid",
        "refresh_provider"]


def test_sync_restarts_and_leaves_conflicts_open(spark, data_dir):
    import os

    from occspark.plans.catalog import known_datasets, sync_datasets
    from occspark.session import shared_dir
    from occspark.sinks.stage import read_stage
    from occspark.sources.tables import Tables

    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    out = shared_dir(spark, "test")
    datasets = known_datasets(t, t.occurrence)
    first = sync_datasets(t, datasets, out).collect()
    conflicts = {r["guid"] for r in first if r["action"] == "conflict"}
    assert {r["action"] for r in first} >= {"create"} and conflicts
    done = read_stage(spark, out, "sync_ledger").subtract(t.sync_ledger.select("stage", "datasetKey", "attempt", "status", "logged_at"))
    assert {r["datasetKey"] for r in done.collect()} == {r["guid"] for r in first if r["entity"] == "resource"} - conflicts
    assert "create" not in {r["action"] for r in sync_datasets(t, datasets, out).collect()}


def test_a_value_cleared_in_the_registry_is_cleared_in_the_catalog(spark, keys, resources):
    plan = spark.createDataFrame([(A, "update", "dr1")], "guid string, action string, uid string")
    records = spark.createDataFrame([(A, None, None)], "guid string, name string, provider_uid string")
    now = resources.withColumn("provider_uid", F.lit("dp1"))
    row = cat.next_snapshot(now, plan, records).where("uid = 'dr1'").first()
    assert (row["name"], row["provider_uid"]) == (None, "dp1")


def test_a_stopped_sync_leaves_all_snapshots_as_they_were(spark, data_dir, monkeypatch):
    import os

    from occspark.plans.catalog import known_datasets, sync_datasets
    from occspark.session import shared_dir
    from occspark.sinks.stage import read_stage, stage_names
    from occspark.sources.tables import Tables

    t, out = Tables(spark, os.path.join(data_dir, "sf0.001")), shared_dir(spark, "test")
    datasets = known_datasets(t, t.occurrence)
    sync_datasets(t, datasets.limit(3), out)
    names = ("catalog_provider", "catalog_resource", "sync_ledger")
    assert stage_names(spark, out) == set(names)
    before = [sorted(map(str, read_stage(spark, out, n).collect())) for n in names]

    def stop(*args):
        raise KeyboardInterrupt
    with monkeypatch.context() as patched:
        patched.setattr("occspark.sinks.stage.commit", stop)
        with pytest.raises(KeyboardInterrupt):
            sync_datasets(t, datasets, out)
    assert [sorted(map(str, read_stage(spark, out, n).collect())) for n in names] == before
    sync_datasets(t, datasets, out)
    assert all(len(read_stage(spark, out, n).collect()) >= len(b) for n, b in zip(names, before))
