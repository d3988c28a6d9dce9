"""Catalog jobs: plan the creates, updates and deletes that keep the catalog in step
with the registry and the harvest, and write the next catalog snapshots."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occspark.operators import catalog as cat
from occspark.operators.ledger import ledger_events, pending_resume, pending_retry
from occspark.operators.quality import harvest_keys
from occspark.session import shared_dir
from occspark.sinks.stage import materialize_all, read_stage, stage_names
from occspark.sources.tables import Tables

# Study area named in catalog texts, and where the split archives are published.
REGION = "Northland"
ARCHIVE_BASE_URL = "https://catalog.example.org/split"

PLAN_COLUMNS = ["entity", "guid", "action", "uid", "provider_uid"]


def enrich_datasets(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cat.enrich_datasets(harvest_keys(t.occurrence), t.dataset, t.organization, t.installation)


def map_resources(spark: SparkSession, root: str) -> DataFrame:
    out = cat.map_resources(Tables(spark, root).dataset, REGION, ARCHIVE_BASE_URL)
    return out.drop("publishingOrganizationKey")


def map_providers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cat.map_providers(t.organization, t.installation)


def guid_match_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return cat.match_cardinality(Tables(spark, root).catalog_resource)


def find_stale_resources(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cat.find_stale(t.catalog_resource, harvest_keys(t.occurrence)).select("uid", "guid")


def _write(df: DataFrame, folder: str, name: str) -> None:
    df.write.mode("errorifexists").parquet(f"{folder}/{name}")


def upsert_providers(spark: SparkSession, root: str) -> DataFrame:
    """Plan for every registry organization against the catalog providers; writes the next
    provider snapshot."""
    t = Tables(spark, root)
    plan = cat.provider_plan(t.organization.select(F.col("key").alias("guid")), t.catalog_provider)
    out = shared_dir(spark, "catalog")
    _write(plan, out, "provider_plan")
    plan = spark.read.parquet(f"{out}/provider_plan")
    records = cat.map_providers(t.organization, t.installation)
    _write(cat.next_snapshot(t.catalog_provider, plan, records), out, "catalog_provider")
    return plan


def _provider_records(t: Tables) -> DataFrame:
    return cat.map_providers(t.organization, t.installation)


def _resource_records(t: Tables, linked_plan: DataFrame) -> DataFrame:
    mapped = cat.map_resources(t.dataset, REGION, ARCHIVE_BASE_URL)
    links = linked_plan.select("guid", "provider_uid")
    return mapped.join(links, "guid", "left")


def upsert_resources(spark: SparkSession, root: str) -> DataFrame:
    """Plan for every registry dataset against the catalog resources, each linked to its
    publisher's provider after the provider plan; writes the next resource snapshot and the
    conflicts."""
    t = Tables(spark, root)
    out = shared_dir(spark, "catalog")
    providers = cat.provider_plan(t.organization.select(F.col("key").alias("guid")), t.catalog_provider)
    _write(providers, out, "provider_plan")
    providers = spark.read.parquet(f"{out}/provider_plan")
    plan = cat.resource_plan(t.dataset.select(F.col("key").alias("guid")), t.catalog_resource)
    plan = cat.link_providers(plan, t.dataset, providers)
    _write(plan, out, "resource_plan")
    plan = spark.read.parquet(f"{out}/resource_plan")
    _write(plan.filter(F.col("action") == "conflict"), out, "conflicts")
    _write(cat.next_snapshot(t.catalog_resource, plan, _resource_records(t, plan)), out, "catalog_resource")
    return plan.select("guid", "action", "uid", "provider_uid")


def sync_datasets(t: Tables, datasets: DataFrame, out: str) -> DataFrame:
    """Sync the given registry datasets: one action per publisher and per dataset; returns the plan.

    ``out`` keeps the catalog's provider and resource snapshots and the ledger as stage
    tables.  The first run starts from the given tables and later ones from what the run
    before left, so a second run creates nothing.  Datasets in conflict are not synced
    and get no ledger row, so a resume meets them again.
    """
    spark = t.spark
    run, kept = f"{out}/run-{uuid.uuid4().hex[:12]}", stage_names(spark, out)

    def current(name: str) -> DataFrame:
        return read_stage(spark, out, name) if name in kept else getattr(t, name)

    providers, resources, ledger = (current(n) for n in ("catalog_provider", "catalog_resource", "sync_ledger"))
    orgs = t.organization.select(F.col("key").alias("guid"))
    publishers = (datasets.select(F.col("publishingOrganizationKey").alias("guid")).distinct()
                  .join(orgs, "guid", "left_semi"))
    _write(cat.provider_plan(publishers, providers), run, "provider_plan")
    prov_plan = spark.read.parquet(f"{run}/provider_plan")
    res_plan = cat.resource_plan(datasets.select(F.col("key").alias("guid")), resources)
    _write(cat.link_providers(res_plan, datasets, prov_plan), run, "resource_plan")
    res_plan = spark.read.parquet(f"{run}/resource_plan")
    synced = res_plan.filter(F.col("action") != "conflict").select(F.col("guid").alias("datasetKey"))
    events = ledger.unionByName(ledger_events(synced, ledger, "catalog_sync", "ok"), allowMissingColumns=True)
    # The ledger says what the catalog holds, so all three change together.
    materialize_all({"catalog_provider": cat.next_snapshot(providers, prov_plan, _provider_records(t)),
                     "catalog_resource": cat.next_snapshot(resources, res_plan, _resource_records(t, res_plan)),
                     "sync_ledger": events}, out)
    return (prov_plan.select(F.lit("provider").alias("entity"), "guid", "action", "uid",
                             F.lit(None).cast("string").alias("provider_uid"))
            .unionByName(res_plan.select(F.lit("resource").alias("entity"), "guid", "action", "uid",
                                         "provider_uid")))


def known_datasets(t: Tables, occurrence: DataFrame) -> DataFrame:
    """Registry datasets that a harvest holds records of."""
    return t.dataset.join(harvest_keys(occurrence).withColumnRenamed("datasetKey", "key"), "key", "left_semi")


def sync_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole catalog sync for the harvest's datasets known to the registry."""
    t = Tables(spark, root)
    return sync_datasets(t, known_datasets(t, t.occurrence), out or shared_dir(spark, "sync"))


def build_catalog_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One create or update request per harvested dataset, with its full body.

    Writes each body as a JSON document (``requests``) and the datasets that several
    catalog resources claim (``conflicts``), which get no request."""
    t = Tables(spark, root)
    out = out or shared_dir(spark, "requests")
    datasets = known_datasets(t, t.occurrence)
    matches = cat.match_cardinality(t.catalog_resource)
    bodies = cat.request_bodies(datasets, REGION, ARCHIVE_BASE_URL)
    found = bodies.join(matches.select("guid", "n", "min_uid"), "guid", "left")
    _write(found.where("n > 1").select("guid", "n"), out, "conflicts")
    sent = found.where("coalesce(n, 0) <= 1")
    path = F.concat_ws("/", F.lit("/ws/dataResource"), "min_uid")
    requests = sent.select("guid", F.when(F.col("n") == 1, "PUT").otherwise("POST").alias("method"), path.alias("path"), *bodies.columns[1:])
    body = F.to_json(F.struct(*bodies.columns), {"ignoreNullFields": "false"})
    _write(requests.select("method", "path", body.alias("body")), out, "requests")
    return requests


# Dataset key requested for the single-dataset sync; matched after lower-casing.
SINGLE_DATASET_KEY = "5F0A0C3E-93B1-4E0A-9C11-7D2B3E4F5A61"


def sync_single_dataset(spark: SparkSession, root: str, key: str = SINGLE_DATASET_KEY) -> DataFrame:
    """Catalog sync limited to one dataset key (case-insensitive request) and its publisher."""
    t = Tables(spark, root)
    datasets = t.dataset.filter(F.col("key") == key.lower())
    return sync_datasets(t, datasets, shared_dir(spark, "sync"))


def delete_resources_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Delete the first catalog resource of each harvested dataset; writes the next snapshot."""
    t = Tables(spark, root)
    plan, remaining = cat.delete_by_dataset(harvest_keys(t.occurrence), t.catalog_resource)
    out = shared_dir(spark, "catalog")
    _write(plan, out, "delete_plan")
    _write(remaining, out, "catalog_resource")
    return spark.read.parquet(f"{out}/delete_plan")


def delete_resources_by_uid(spark: SparkSession, uids: DataFrame, resources: DataFrame) -> DataFrame:
    """Delete the listed resources; writes the next snapshot and returns one outcome per uid."""
    plan, remaining = cat.delete_by_uid(uids, resources)
    out = shared_dir(spark, "catalog")
    _write(plan, out, "delete_plan")
    _write(remaining, out, "catalog_resource")
    return spark.read.parquet(f"{out}/delete_plan")


def pending_datasets_retry(spark: SparkSession, root: str, stage: str = "attribution") -> DataFrame:
    return pending_retry(Tables(spark, root).sync_ledger, stage)


def pending_datasets_resume(spark: SparkSession, root: str, stage: str = "catalog_sync") -> DataFrame:
    t = Tables(spark, root)
    keys = t.dataset.select(F.col("key").alias("datasetKey"))
    return pending_resume(keys, t.sync_ledger, stage).select("datasetKey", "last_status")
