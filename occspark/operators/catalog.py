"""Catalog synchronisation as joins over snapshots.

The registry (datasets, organizations, installations) is compared with the
downstream catalog (resources, providers).  Instead of calling services, each
operator returns a change plan and, where the catalog changes, the next
snapshot.  New catalog ids continue after the highest existing number of
their prefix, in ascending registry-key order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occspark.functions.keys import uid_number
from occspark.operators.sequence import rank_rows

# Texts of a catalog resource made from a registry dataset.
RESOURCE_TYPE = "records"
RESOURCE_STATUS = "identified"
SEARCH_URL = "https://records.example.org/occurrence/search?dataset_key={key}&state_province={region}&advanced=1"


def _next_uids(created: DataFrame, guid: str, existing: DataFrame, prefix: str,
                out: str = "uid") -> DataFrame:
    """Give each created row ``prefix`` + (highest existing number + its rank by guid)."""
    top = existing.agg(F.max(uid_number("uid"))).first()[0] or 0
    ranked = rank_rows(created, [guid], "_rank")
    return (ranked.withColumn(out, F.concat(F.lit(prefix), (F.lit(top) + F.col("_rank")).cast("string")))
            .drop("_rank"))


def match_cardinality(catalog: DataFrame, guid: str = "guid") -> DataFrame:
    """(guid, n, min_uid, kind): catalog entries per non-null guid; 'one' or 'ambiguous'."""
    return (catalog.filter(F.col(guid).isNotNull()).groupBy(guid)
            .agg(F.count(F.lit(1)).alias("n"), F.min_by("uid", uid_number("uid")).alias("min_uid"))
            .withColumn("kind", F.when(F.col("n") == 1, "one").otherwise("ambiguous")))


def first_installation(installations: DataFrame) -> DataFrame:
    """Per organization: n_installations and first_endpoint, the first endpoint url of
    its installation with the smallest key (null if that list is empty)."""
    return installations.groupBy(F.col("organizationKey")).agg(
        F.count(F.lit(1)).alias("n_installations"),
        F.get(F.min_by("endpoints", "key"), 0)["url"].alias("first_endpoint"))


def map_resources(datasets: DataFrame, region: str, base_url: str) -> DataFrame:
    """Registry datasets as catalog resource records (no uid: the catalog assigns it)."""
    suffix = f" ({region})"
    search = (F.concat(F.lit(SEARCH_URL.split("{key}")[0]), F.col("key"),
                       F.lit(SEARCH_URL.split("{key}")[1].replace("{region}", region.lower()))))
    return datasets.select(
        F.col("key").alias("guid"),
        F.concat(F.col("title"), F.lit(suffix)).alias("name"),
        F.concat(F.col("description"), F.lit(suffix)).alias("pubDescription"),
        F.col("homepage").alias("websiteUrl"),
        F.col("license").alias("rights"),
        F.col("citation.text").alias("citation"),
        F.col("doi"),
        search.alias("techDescription"),
        F.concat(F.lit(base_url.rstrip("/") + "/"), F.col("key"), F.lit(".zip")).alias("archive_url"),
        F.lit(RESOURCE_TYPE).alias("resourceType"),
        F.lit(RESOURCE_STATUS).alias("status"),
        F.lit(True).alias("gbifDataset"),
        F.lit(None).cast("string").alias("address"),
        F.col("publishingOrganizationKey"))


def request_bodies(datasets: DataFrame, region: str, base_url: str) -> DataFrame:
    """The nested body of the request that creates or updates each dataset's resource, one column a field."""
    suffix, empty, nothing = F.lit(f" ({region})"), F.array().cast("array<string>"), F.lit(None).cast("string")
    connection = F.struct(F.lit("DwCA").alias("protocol"), F.concat(F.lit(base_url.rstrip("/") + "/"), "key", F.lit(".zip")).alias("url"),
                          F.array(F.lit("gbifID")).alias("termsForUniqueKey"))
    fields = {
        "guid": F.col("key"), "name": F.concat("title", suffix), "pubDescription": F.concat("description", suffix),
        "websiteUrl": F.col("homepage"), "rights": F.col("license"), "citation": F.col("citation.text"), "address": nothing,
        "networkMembership": nothing, "hubMembership": empty, "taxonomyCoverageHints": empty, "attributions": empty,
        "resourceType": F.lit(RESOURCE_TYPE), "status": F.lit(RESOURCE_STATUS), "gbifDataset": F.lit(True),
        "contentTypes": F.array(F.lit("point occurrence data"), F.lit("gbif import")), "connectionParameters": connection,
    }
    return datasets.select(*[column.alias(name) for name, column in fields.items()])


def map_providers(organizations: DataFrame, installations: DataFrame) -> DataFrame:
    """Registry organizations as catalog provider records: first phone, first email and a
    website (first non-empty homepage, else the first installation endpoint)."""
    inst = first_installation(installations)
    home = F.get(F.col("homepage"), 0)
    joined = organizations.join(inst, organizations["key"] == inst["organizationKey"], "left")
    return joined.select(
        F.col("key").alias("guid"),
        F.col("title").alias("name"),
        F.col("description").alias("pubDescription"),
        "latitude", "longitude",
        F.get(F.col("phone"), 0).alias("phone"),
        F.get(F.col("email"), 0).alias("email"),
        F.when(home.isNotNull() & (home != ""), home).otherwise(F.col("first_endpoint")).alias("websiteUrl"))


def enrich_datasets(keys: DataFrame, datasets: DataFrame, organizations: DataFrame,
                    installations: DataFrame) -> DataFrame:
    """Harvest keys followed to registry dataset, publisher and its installations.

    Keys unknown to the registry are skipped.  The registry side is small per
    harvest key, and every join is an equi-join on a registry key.
    """
    ds = datasets.select(F.col("key").alias("datasetKey"), "title", "publishingOrganizationKey")
    org = organizations.select(F.col("key").alias("publishingOrganizationKey"), F.col("title").alias("org_title"))
    inst = first_installation(installations).withColumnRenamed("organizationKey", "publishingOrganizationKey")
    return (keys.join(ds, "datasetKey", "inner")
            .join(org, "publishingOrganizationKey", "left")
            .join(inst, "publishingOrganizationKey", "left")
            .select("datasetKey", "title", "publishingOrganizationKey", "org_title",
                    F.coalesce("n_installations", F.lit(0)).cast("bigint").alias("n_installations"),
                    "first_endpoint"))


def provider_plan(org_keys: DataFrame, providers: DataFrame) -> DataFrame:
    """(guid, action, uid) per organization key: 'update' with the lowest-numbered provider
    whose guid matches, else 'create' with a new 'dp' uid."""
    matches = (providers.filter(F.col("guid").isNotNull()).groupBy("guid")
               .agg(F.min_by("uid", uid_number("uid")).alias("_uid")))
    keyed = org_keys.select(F.col("guid")).distinct().join(matches, "guid", "left")
    updates = keyed.filter(F.col("_uid").isNotNull()).select(
        "guid", F.lit("update").alias("action"), F.col("_uid").alias("uid"))
    created = _next_uids(keyed.filter(F.col("_uid").isNull()).select("guid"), "guid", providers, "dp")
    return updates.unionByName(created.select("guid", F.lit("create").alias("action"), "uid"))


def resource_plan(dataset_keys: DataFrame, resources: DataFrame) -> DataFrame:
    """(guid, action, uid) per dataset key by its number of catalog resources:
    0 'create' (new 'dr' uid), 1 'update', more 'conflict' (null uid)."""
    card = match_cardinality(resources)
    keyed = dataset_keys.select("guid").distinct().join(card.select("guid", "n", "min_uid"), "guid", "left")
    existing = keyed.filter(F.col("n").isNotNull()).select(
        "guid",
        F.when(F.col("n") == 1, "update").otherwise("conflict").alias("action"),
        F.when(F.col("n") == 1, F.col("min_uid")).alias("uid"))
    created = _next_uids(keyed.filter(F.col("n").isNull()).select("guid"), "guid", resources, "dr")
    return existing.unionByName(created.select("guid", F.lit("create").alias("action"), "uid"))


def link_providers(plan: DataFrame, publishers: DataFrame, providers_after: DataFrame) -> DataFrame:
    """Add ``provider_uid``: the uid of the dataset's publisher after the provider plan."""
    pub = publishers.select(F.col("key").alias("guid"), F.col("publishingOrganizationKey").alias("_pub"))
    prov = providers_after.select(F.col("guid").alias("_pub"), F.col("uid").alias("provider_uid"))
    return plan.join(pub, "guid", "left").join(prov, "_pub", "left").drop("_pub")


def next_snapshot(current: DataFrame, plan: DataFrame, records: DataFrame, now_col=None) -> DataFrame:
    """Catalog after applying a plan: untouched rows, updated rows with fresh values, new rows.

    ``records`` holds the mapped values by ``guid``, and a value that the registry has
    cleared is cleared here too.  Columns that the records lack keep their current value,
    and so does a provider link when the publisher has no provider.  Conflicts change nothing.
    """
    now = now_col if now_col is not None else F.current_timestamp()
    upd = plan.filter(F.col("action") == "update").select("uid", "guid")
    new = plan.filter(F.col("action") == "create").select("uid", "guid")
    rec_cols = [c for c in records.columns if c in current.columns and c not in ("uid", "guid")]
    rec = records.select("guid", F.lit(True).alias("_known"), *[F.col(c).alias(f"_new_{c}") for c in rec_cols])

    def fresh(c: str):
        if c == "provider_uid":
            return F.coalesce(f"_new_{c}", c)
        return F.when(F.col("_known"), F.col(f"_new_{c}")).otherwise(F.col(c))

    touched = current.join(upd.select("uid"), "uid", "left_semi")
    untouched = current.join(upd.select("uid"), "uid", "left_anti")
    updated = touched.join(rec, "guid", "left").select(*[
        fresh(c).alias(c) if c in rec_cols else
        now.alias(c) if c == "lastUpdated" else F.col(c) for c in current.columns])
    created = new.join(rec, "guid", "left").select(*[
        F.col("uid") if c == "uid" else F.col("guid") if c == "guid" else
        F.col(f"_new_{c}").alias(c) if c in rec_cols else
        now.alias(c) if c in ("dateCreated", "lastUpdated") else
        F.lit(None).cast(current.schema[c].dataType).alias(c) for c in current.columns])
    return untouched.unionByName(updated).unionByName(created)


def delete_by_dataset(keys: DataFrame, resources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per key, delete the lowest-numbered resource with that guid, else 'not_found'.

    Returns (plan(datasetKey, action, uid), next snapshot)."""
    first = (resources.filter(F.col("guid").isNotNull()).groupBy("guid")
             .agg(F.min_by("uid", uid_number("uid")).alias("uid")))
    plan = (keys.select("datasetKey").distinct()
            .join(first.withColumnRenamed("guid", "datasetKey"), "datasetKey", "left")
            .select("datasetKey", F.when(F.col("uid").isNotNull(), "delete").otherwise("not_found").alias("action"),
                    "uid"))
    remaining = resources.join(plan.filter(F.col("uid").isNotNull()).select("uid"), "uid", "left_anti")
    return plan, remaining


def delete_by_uid(uids: DataFrame, resources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One outcome per listed uid ('deleted' or 'not_found') and the snapshot without them."""
    listed = uids.select("uid").distinct()
    hit = resources.select("uid").withColumn("_hit", F.lit(True))
    plan = listed.join(hit, "uid", "left").select(
        "uid", F.when(F.col("_hit"), "deleted").otherwise("not_found").alias("outcome"))
    return plan, resources.join(listed, "uid", "left_anti")


def find_stale(resources: DataFrame, keys: DataFrame) -> DataFrame:
    """Registry-imported resources whose dataset key is no longer harvested."""
    imported = resources.filter(F.col("gbifDataset") & F.col("guid").isNotNull())
    return imported.join(keys.select(F.col("datasetKey").alias("guid")), "guid", "left_anti")


def relink_resources(overrides: DataFrame, resources: DataFrame, providers: DataFrame,
                     datasets: DataFrame) -> DataFrame:
    """Plan for refreshing chosen resources by uid with optional link overrides.

    A resource unknown to the catalog, or whose dataset the registry no longer
    has, is skipped with a reason.  Without a provider override, the provider
    is looked up by the dataset's publisher (lowest-numbered match).  A named
    provider is linked as is; its details are refreshed only when its guid is
    that publisher.  Institution and collection links default to the current ones.
    """
    res = resources.select("uid", "guid", F.lit(True).alias("_known"),
                           F.col("provider_uid").alias("_cur_provider"),
                           F.col("institution_uid").alias("_cur_institution"),
                           F.col("collection_uid").alias("_cur_collection"))
    ds = datasets.select(F.col("key").alias("guid"), F.col("publishingOrganizationKey").alias("_pub"))
    by_pub = (providers.filter(F.col("guid").isNotNull()).groupBy("guid")
              .agg(F.min_by("uid", uid_number("uid")).alias("_pub_provider"))
              .withColumnRenamed("guid", "_pub"))
    prov_guid = providers.select(F.col("uid").alias("provider_uid"), F.col("guid").alias("_prov_guid"))
    o = overrides.select("uid", F.col("provider_uid").alias("_ov_provider"),
                         F.col("institution_uid").alias("_ov_institution"),
                         F.col("collection_uid").alias("_ov_collection"))
    joined = (o.join(res, "uid", "left").join(ds, "guid", "left").join(by_pub, "_pub", "left"))
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_resource"))
              .when(F.col("_pub").isNull(), F.lit("unknown_dataset")))
    plan = joined.select(
        "uid", "guid",
        F.when(reason.isNull(), F.lit("update")).otherwise(F.lit("skip")).alias("action"),
        reason.alias("reason"),
        F.coalesce("_ov_provider", "_pub_provider").alias("provider_uid"),
        F.coalesce("_ov_institution", "_cur_institution").alias("institution_uid"),
        F.coalesce("_ov_collection", "_cur_collection").alias("collection_uid"),
        "_pub")
    plan = plan.join(prov_guid, "provider_uid", "left")
    return plan.select("uid", "guid", "action", "reason", "provider_uid", "institution_uid", "collection_uid",
                       ((F.col("action") == "update") & F.col("_prov_guid").eqNullSafe(F.col("_pub")))
                       .alias("refresh_provider"))
