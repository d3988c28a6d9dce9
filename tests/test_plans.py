"""Physical plans: pushed-down scans, broadcast of bounded sides, no Python in relational work."""

import os

from pyspark.sql import functions as F

from occspark.operators.quality import valid_rows
from occspark.operators.routing import id_index
from occspark.operators.spatial import locate
from occspark.sources.tables import Tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_clip_scan_is_pruned_and_pushed(spark, sf001):
    t = Tables(spark, sf001)
    pts = t.occurrence.select("gbifID", "decimalLongitude", "decimalLatitude")
    plan = _plan(locate(pts, t.boundary, keep_all=False))
    assert "PushedFilters: [IsNotNull(decimalLongitude), IsNotNull(decimalLatitude), " \
           "GreaterThanOrEqual(decimalLongitude" in plan
    assert "ReadSchema: struct<gbifID:bigint,decimalLongitude:double,decimalLatitude:double>" in plan
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_id_index_is_one_shuffle_on_the_id(spark, sf001):
    plan = _plan(id_index(Tables(spark, sf001).occurrence))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Exchange hashpartitioning(gbifID" in plan


def test_validation_stays_in_the_jvm(spark, sf001):
    plan = _plan(valid_rows(Tables(spark, sf001).occurrence).select("datasetKey"))
    assert "Python" not in plan and "RLIKE" in plan


def test_region_summary_reuses_one_exchange_of_region_rows(spark, sf001):
    from occspark.plans.region import region_dataset_summary
    df = region_dataset_summary(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert "isFinalPlan=true" in plan
    assert plan.count("ReusedExchange") >= 2


def test_taxon_list_shuffles_and_sorts_no_wide_rows(spark, sf001):
    from occspark.operators.taxa import distinct_taxa
    plan = _plan(distinct_taxa(Tables(spark, sf001).occurrence))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_tracing_indexes_only_the_records_asked_for(spark, sf001):
    from occspark.operators.routing import trace_records
    t = Tables(spark, sf001)
    traced = trace_records(t.verbatim.select("gbifID"), t.occurrence, t.verbatim.select("gbifID").limit(3))
    # The core is cut down to the ids before its rows are grouped.
    plan = traced._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("max_by") < plan.rindex("LeftSemi")


def test_extension_meets_the_index_once(spark, sf001):
    from occspark.operators.routing import id_index
    from occspark.plans.split import split_extension
    from occspark.session import shared_dir
    t = Tables(spark, sf001)
    routed, n_orphans = split_extension(t.verbatim, id_index(t.occurrence), shared_dir(spark, "test"), "verbatim", ("download", "line_no"))
    assert "Join" not in _plan(routed)
    assert routed.count() + n_orphans == t.verbatim.count()


def test_name_report_is_observed_while_names_are_written(spark, sf001, monkeypatch):
    import json

    from occspark.plans import taxa
    reports = []
    monkeypatch.setattr(taxa, "write_small_file", lambda spark, path, text: reports.append(json.loads(text)))
    names = taxa.canonicalize_scientific_names(spark, sf001)
    sent = Tables(spark, sf001).occurrence.select("download", "line_no", F.col("scientificName").alias("sent"))
    changed = names.dropDuplicates(["download", "line_no"]).join(sent, ["download", "line_no"]).where("not (scientificName <=> sent)").count()
    assert reports == [{"rows_read": sent.count(), "names_changed": changed}]


def test_coordinate_agreement_matches_a_plain_count(spark, data_dir):
    import re

    from occspark.plans.region import coordinate_agreement
    root = os.path.join(data_dir, "sf0.001")
    last = {}
    for r in valid_rows(Tables(spark, root).occurrence).select("gbifID", "download", "line_no", "datasetKey", "decimalLatitude", "decimalLongitude").collect():
        if last.get((r["gbifID"], r["download"]), r)["line_no"] <= r["line_no"]:
            last[r["gbifID"], r["download"]] = r

    def degrees(text, letters, most):
        found = re.fullmatch(rf""" *(-?) *(\d+)(?:([.,]\d+)|° *(\d+)(?:([.,]\d+)? *'|' *(\d+)([.,]\d+)?"))? *([{letters}]?) *""", text or "", re.I | re.A)
        if not found or found[1] and found[8]:
            return None
        whole, part, minutes, m_part, seconds, s_part = (float((x or "0").replace(",", ".")) for x in found.groups()[1:7])
        value = whole + part + (minutes + m_part) / 60 + (seconds + s_part) / 3600
        return None if value > most or minutes >= 60 or seconds >= 60 else -value if found[1] or found[8].upper() == letters[1] else value

    counts = {}
    for r in spark.read.parquet(f"{root}/verbatim_location.parquet").collect():
        if o := last.get((r["gbifID"], r["download"])):
            pairs = [(degrees(r["verbatimLatitude"], "NS", 90), o["decimalLatitude"]), (degrees(r["verbatimLongitude"], "EW", 180), o["decimalLongitude"])]
            compared = all(None not in p for p in pairs)
            total = counts.setdefault(o["datasetKey"], [0, 0, 0])
            total[0] += 1
            total[1] += compared
            total[2] += compared and all(abs(a - b) <= 0.01 + 1e-9 for a, b in pairs)
    assert {r["datasetKey"]: [r["n_rows"], r["n_compared"], r["n_agree"]] for r in coordinate_agreement(spark, root).collect()} == counts
