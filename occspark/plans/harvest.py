"""The whole regional harvest: clip, split, package and plan the catalog sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occspark.operators.quality import harvest_keys, valid_rows
from occspark.plans.archive import package_archives, routed_extensions
from occspark.plans.catalog import known_datasets, sync_datasets
from occspark.plans.region import clip_occurrences, restrict_verbatim
from occspark.plans.split import split_core
from occspark.session import shared_dir
from occspark.sources.tables import Tables

DATA_MEMBERS = ("occurrence.txt", "verbatim.txt", "multimedia.txt")


def regional_pipeline(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run all stages and return the rows that each received and handed on.

    ``out`` gets the stage tables (``stages``), the split with its quarantine (``split``),
    one archive per dataset (``package``), the catalog snapshots and change plans
    (``catalog``), and the datasets left out of the sync: those with several catalog
    resources (``conflicts``) and those that the registry lacks (``unknown_datasets``).
    """
    t = Tables(spark, root)
    out = out or shared_dir(spark, "harvest")
    core = clip_occurrences(spark, root, f"{out}/stages")[0].drop("via")
    verbatim = restrict_verbatim(spark, root, core, f"{out}/stages")
    split = split_core(spark, core, f"{out}/split", t.sidecar)
    extensions = routed_extensions(core, verbatim, t.multimedia)
    routed = [e.count() for e in extensions]
    manifest = package_archives(t, f"{out}/package", "zip", core, extensions)
    packed = manifest.where(F.col("member").isin(*DATA_MEMBERS)).agg(F.coalesce(F.sum("n_rows"), F.lit(0))).first()[0]

    keys, known = harvest_keys(core), known_datasets(t, core)
    plan = sync_datasets(t, known, f"{out}/catalog").where("entity = 'resource'")
    plan.where("action = 'conflict'").select("guid").write.parquet(f"{out}/conflicts")
    keys.join(known.select(F.col("key").alias("datasetKey")), "datasetKey", "left_anti").write.parquet(f"{out}/unknown_datasets")

    n_core, n_verbatim, n_media, n_split = core.count(), verbatim.count(), t.multimedia.count(), valid_rows(core).count()
    stages = [
        ("clip_occurrence", t.occurrence.count(), n_core),
        ("clip_verbatim", t.verbatim.count(), n_verbatim),
        ("split_occurrence", n_core, split.rows.count()),
        ("split_verbatim", n_verbatim, routed[0]),
        ("split_multimedia", n_media, routed[1]),
        ("package", n_split + sum(routed), packed),
        ("sync", keys.count(), plan.where("action <> 'conflict'").count()),
    ]
    return spark.createDataFrame(stages, "stage string, n_in long, n_out long")
