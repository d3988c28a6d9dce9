"""The split job: one archive folder per source dataset.

Validates dataset keys, quarantines rejects, writes one occurrence file per
dataset in input order, routes the verbatim and multimedia extensions through
the record-id index, and writes the id, dataset, collection and institution
indexes.  Two shuffles carry the work: by range of (dataset, input order) for
writing, and by ``gbifID`` for routing.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occspark.operators.indexes import code_index, dataset_ids, in_order_of_appearance, index_lines, split_summary
from occspark.operators.quality import quarantine, validate_keys
from occspark.operators.routing import datasets_with_media, id_index, orphan_counts, route
from occspark.operators.sequence import number_within_key
from occspark.plans.split_state import CODES, as_index, dataset_counts, first_codes, id_state, store_ids
from occspark.session import shared_dir
from occspark.sinks.buckets import write_bucketed
from occspark.sinks.commits import commit, committed, new_batch_folder
from occspark.sinks.files import path_exists, write_small_file
from occspark.sinks.split import tsv_line, write_lines, write_split
from occspark.sinks.stage import stored
from occspark.sources.tables import Tables

ORDER = ("download", "line_no")
# Tables with a row for each dataset are broadcast up to this size.
BROADCAST_KEYS = 1_000_000
SPLIT_COLUMNS = ["datasetKey", "seq", "gbifID", "download", "line_no"]


def write_quarantine(occurrence: DataFrame, path: str, with_header: bool = True) -> str:
    """Rejected rows as tab-separated lines with their quote count, after a header line."""
    cols = occurrence.columns
    line = F.concat_ws("\t", tsv_line(cols), F.col("quote_count").cast("string"))
    header = "\t".join([*cols, "quote_count"]) if with_header else None
    return write_lines(quarantine(occurrence), path, list(ORDER), header=header, line=line)


def write_index_tables(index: DataFrame, ids: DataFrame | None, codes: list[DataFrame], out: str) -> DataFrame:
    """Write index files (one text folder per kind) and return their lines.

    ``codes`` are the collection and the institution index.  Without ``ids`` there is no
    dataset file: a list of all ids of a dataset is one line, and the row table of a split
    holds the same as rows.
    """
    if ids is None:
        ids = index.select("datasetKey").limit(0).withColumn("ids", F.array().cast("array<bigint>"))
    lines = index_lines(index, ids, *codes)
    lines.select("line", "kind").write.mode("errorifexists").partitionBy("kind").text(f"{out}/index")
    return lines


def _write_report(spark: SparkSession, out: str, name: str, row: dict) -> None:
    write_small_file(spark, f"{out}/{name}.json", json.dumps(row, sort_keys=True))


@dataclass
class SplitOutput:
    folder: str
    rows: DataFrame          # SPLIT_COLUMNS
    index: DataFrame         # gbifID, datasetKey, n_keys
    summary: dict


def split_folders(spark: SparkSession, out: str, member: str) -> list[str]:
    """Where the committed batches of a split keep ``member``, oldest first.

    A dataset's file is what these folders hold for it, one after the other.
    """
    folders = [f"{folder}/{member}" for _, folder in committed(spark, out)]
    return [f for f in folders if path_exists(spark, f)]


def read_split(spark: SparkSession, out: str) -> DataFrame:
    """The row table of a split: every valid row with its position in its dataset's file."""
    return spark.read.parquet(*split_folders(spark, out, "rows"))


def _add_batch(spark: SparkSession, occurrence: DataFrame, sidecars: DataFrame | None, out: str) -> SplitOutput:
    """Split ``occurrence`` into a new batch after those that ``out`` has.

    The wide rows are sorted once, to write the files.  Positions are numbered on a few columns
    in the same order; counts and the id index come from them, and from the tables that stand
    for earlier batches.

    The batch goes to a folder of its own and counts once its commit is written, last
    of all.  A run that stops on the way leaves ``out`` as it was, and can be repeated.
    """
    batches = [f for _, f in committed(spark, out)]
    folder = new_batch_folder(out, len(batches))
    before = {name: spark.read.parquet(f"{batches[-1]}/{name}") for name in ("datasets", "codes")} if batches else {"datasets": None, "codes": None}
    valid, _ = validate_keys(occurrence)
    new_keys = None if not batches else valid.select("datasetKey").distinct().join(before["datasets"], "datasetKey", "left_anti")
    # With the id, lines that share a place are in one order in the files and in the row table.
    order = (*ORDER, "gbifID")
    places = valid.select("datasetKey", "gbifID", *ORDER).orderBy("datasetKey", *order)
    numbered = number_within_key(places, ["datasetKey"], list(order), sorted_input=places)
    if batches:
        base = before["datasets"].withColumnRenamed("n", "_base")
        numbered = (numbered.join(F.broadcast(base) if base.count() <= BROADCAST_KEYS else base, "datasetKey", "left")
                    .withColumn("seq", F.col("seq") + F.coalesce("_base", F.lit(0))))
    numbered.select(*SPLIT_COLUMNS).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    write_split(valid, f"{folder}/occurrence", occurrence.columns, order=order, header_keys=new_keys, n_rows=rows.count())
    write_quarantine(occurrence, f"{folder}/occurrence_error", with_header=not batches)
    dataset_counts(rows, before["datasets"]).write.parquet(f"{folder}/datasets")
    first_codes(valid, before["codes"]).write.parquet(f"{folder}/codes")
    ids, codes = store_ids(rows, folder, batches), spark.read.parquet(f"{folder}/codes")
    write_index_tables(as_index(ids), None, [in_order_of_appearance(codes.where(F.col("kind") == kind).withColumnRenamed("code", column), column)
                                             for kind, column in CODES.items()], folder)

    rejected = spark.read.text(f"{folder}/occurrence_error").count() - (not batches)
    if batches:
        rejected += json.loads(spark.read.text(f"{batches[-1]}/summary.json", wholetext=True).first()["value"])["n_rejected"]
    summary = spark.read.parquet(f"{folder}/datasets").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_valid"), F.count(F.lit(1)).alias("n_datasets")).first().asDict()
    summary |= codes.agg(*[F.count_distinct(F.when(F.col("kind") == kind, F.col("code"))).alias(f"n_{kind}s") for kind in CODES]).first().asDict()
    summary |= {"n_rejected": rejected, "n_rows": summary["n_valid"] + rejected}
    _write_report(spark, folder, "summary", summary)
    occurrence.select("download").distinct().write.parquet(f"{folder}/downloads")
    if sidecars is not None:
        sidecars.write.parquet(f"{folder}/sidecars")
    commit(spark, out, len(batches), folder)
    return SplitOutput(out, read_split(spark, out).select(*SPLIT_COLUMNS), as_index(id_state(spark, [*batches, folder])), summary)


def split_core(spark: SparkSession, occurrence: DataFrame, out: str | None = None,
               sidecars: DataFrame | None = None) -> SplitOutput:
    """Run the whole occurrence split into ``out`` (a new shared folder by default).

    Writes one occurrence file per dataset, the quarantine, the indexes, a summary, the
    sidecars if given, and the row table that later appends continue from.
    """
    out = out or shared_dir(spark, "split")
    return _add_batch(spark, occurrence, None if sidecars is None else new_sidecars(spark, sidecars, out), out)


def append_split(spark: SparkSession, later: DataFrame, later_sidecars: DataFrame | None,
                 out: str) -> DataFrame:
    """Append a later download to the split in ``out``; returns all split rows afterwards.

    Downloads that the split already holds are skipped, so running the append twice
    changes nothing.  Positions continue after each dataset's last line, only datasets
    new to the split get a header, existing sidecars are kept and each new download's
    ``metadata.xml`` is stored as ``metadata.<download>.xml``, also if it has no rows.

    Rows of earlier downloads are not read.  The newest batch holds the code indexes of all
    rows, and the lines of the id index that it changes (:func:`read_id_index` has all).
    """
    # One number for each download that was ever added.
    held = [r["download"] for r in spark.read.parquet(*split_folders(spark, out, "downloads")).distinct().collect()]
    later = later.where(~F.col("download").isin(held))
    if later_sidecars is not None:
        later_sidecars = new_sidecars(spark, later_sidecars, out)
    if not later.isEmpty() or later_sidecars is not None and not later_sidecars.isEmpty():
        _add_batch(spark, later, later_sidecars, out)
    return read_split(spark, out).select(*SPLIT_COLUMNS)


def new_sidecars(spark: SparkSession, sidecars: DataFrame, out: str) -> DataFrame:
    """The sidecar documents that the split in ``out`` lacks, one for each path.

    The ``metadata.xml`` of a download that came after the first ones becomes ``metadata.<download>.xml``."""
    first = [r["download"] for r in spark.read.parquet(split_folders(spark, out, "downloads")[0]).collect()] if committed(spark, out) else None
    if first is not None:
        own = F.concat(F.lit("metadata."), F.col("download").cast("string"), F.lit(".xml"))
        sidecars = (sidecars.where(~F.col("download").isin(first))
                    .withColumn("path", F.when(F.col("path") == "metadata.xml", own).otherwise(F.col("path"))))
        if earlier := split_folders(spark, out, "sidecars"):
            sidecars = sidecars.join(spark.read.parquet(*earlier).select("path"), "path", "left_anti")
    docs = sidecars.groupBy("path").agg(F.min_by(F.struct("download", "datasetKey", "content"), "download").alias("d"))
    return docs.select("path", "d.download", "d.datasetKey", "d.content")


def read_id_index(spark: SparkSession, out: str) -> DataFrame:
    """gbifID, datasetKey and n_keys of every record of a split."""
    return as_index(id_state(spark, [f for _, f in committed(spark, out)]))


def refresh_split(spark: SparkSession, current: DataFrame, later: DataFrame, out: str) -> DataFrame:
    """Write a split in which every record stands once, as the last valid line of both tables has it.

    Returns gbifID, datasetKey, download, line_no, previous_key and change ('added',
    'updated', 'moved' or 'kept').  Invalid lines never replace a record; those of
    ``later`` are quarantined.  Records that ``later`` lacks stay.
    """
    both = (validate_keys(current)[0].withColumn("_later", F.lit(False))
            .unionByName(validate_keys(later)[0].withColumn("_later", F.lit(True))))
    place = F.struct(*ORDER, "datasetKey")
    last = (both.groupBy("gbifID").agg(F.max(place).alias("now"), F.max(F.when(~F.col("_later"), place)).alias("before"), F.max("_later").alias("sent"))
            .select("gbifID", "now.datasetKey", "now.download", "now.line_no", F.col("before.datasetKey").alias("previous_key"),
                    F.when(F.col("before").isNull(), "added").when(~F.col("sent"), "kept")
                    .when(F.col("now.datasetKey") != F.col("before.datasetKey"), "moved").otherwise("updated").alias("change")))
    last = stored(last, "latest-records")
    # No line of a record comes after its last one, so "not before" finds it, and the wide rows are shuffled by the id alone.
    rows = (both.drop("_later").join(last.select("gbifID", place.alias("_last")), "gbifID")
            .where(place >= F.col("_last")).drop("_last").dropDuplicates(["gbifID"]))
    write_split(rows, f"{out}/occurrence", current.columns, header_keys=last, n_rows=last.count())
    write_quarantine(later, f"{out}/occurrence_error")
    return last


def split_occurrence_by_dataset(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole split job; returns every valid row with its position in its dataset's file."""
    return split_core(spark, Tables(spark, root).occurrence, out).rows


def quarantine_invalid_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose dataset key fails validation, with their quote counts (also written out)."""
    occ = Tables(spark, root).occurrence
    write_quarantine(occ, f"{shared_dir(spark, 'quarantine')}/occurrence_error")
    return quarantine(occ).select("download", "line_no", "gbifID", "datasetKey", "quote_count")


def build_id_index(spark: SparkSession, root: str) -> DataFrame:
    return id_index(Tables(spark, root).occurrence)


def list_dataset_ids(spark: SparkSession, root: str) -> DataFrame:
    return dataset_ids(Tables(spark, root).occurrence)


def index_collection_codes(spark: SparkSession, root: str) -> DataFrame:
    return code_index(Tables(spark, root).occurrence, "collectionCode")


def index_institution_codes(spark: SparkSession, root: str) -> DataFrame:
    return code_index(Tables(spark, root).occurrence, "institutionCode")


def summarize_split(spark: SparkSession, root: str) -> DataFrame:
    return split_summary(Tables(spark, root).occurrence)


def write_index_files(spark: SparkSession, root: str) -> DataFrame:
    """Render and write the id, dataset, collection and institution index files."""
    occ = Tables(spark, root).occurrence
    return write_index_tables(id_index(occ), dataset_ids(occ), [code_index(occ, c) for c in CODES.values()], shared_dir(spark, "index"))


def refresh_split_from_later_download(spark: SparkSession, root: str, later_from: int = 3, out: str | None = None) -> DataFrame:
    """Refresh the split of earlier downloads so that each record stands once, in its latest form."""
    occ = Tables(spark, root).occurrence
    later = F.col("download") >= later_from
    return refresh_split(spark, occ.where(~later), occ.where(later), out or shared_dir(spark, "refreshed"))


def split_extension(extension: DataFrame, index: DataFrame, out: str, member: str,
                    order: tuple[str, ...] = ()) -> tuple[DataFrame, int]:
    """Route an extension to datasets and write its per-dataset files; return (routed rows, orphan count).

    The extension meets the index once; the stored result gives the files, the orphans
    (``<member>_orphans``) and all that follows.  Without ``order`` rows keep their scan
    order through a tag taken before the shuffle.
    """
    rows = extension if order else extension.withColumn("_n", F.monotonically_increasing_id())
    routed = stored(rows.join(index.select("gbifID", "datasetKey"), "gbifID", "left"), member)
    found, lost = routed.where("datasetKey is not null"), routed.where("datasetKey is null")
    write_split(found, f"{out}/{member}", extension.columns, order=order or ("_n",))
    lost.select(*extension.columns).write.parquet(f"{out}/{member}_orphans")
    n_orphans = lost.count()
    _write_report(extension.sparkSession, out, f"{member}_orphan_count", {"n_orphans": n_orphans})
    return found, n_orphans


def split_verbatim_by_dataset(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Route verbatim rows to datasets, write per-dataset files and report orphans."""
    t = Tables(spark, root)
    routed, _ = split_extension(t.verbatim, id_index(t.occurrence), out or shared_dir(spark, "split"), "verbatim", ORDER)
    return number_within_key(routed.select("datasetKey", "gbifID", *ORDER), ["datasetKey"], list(ORDER)).select(*SPLIT_COLUMNS)


def split_multimedia_by_dataset(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Route media rows to datasets, write per-dataset files and the list of datasets with media."""
    t = Tables(spark, root)
    out = out or shared_dir(spark, "split")
    routed, _ = split_extension(t.multimedia, id_index(t.occurrence), out, "multimedia")
    datasets_with_media(routed).select("datasetKey").write.mode("errorifexists").text(f"{out}/multimedia_datasetKeys")
    return routed.select("datasetKey", "gbifID", "type", "identifier", "publisher")


def media_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset with routed media: media rows by type and format, and the share of its records with media."""
    t = Tables(spark, root)
    index = id_index(t.occurrence).select("gbifID", "datasetKey")
    # Media are counted per record before the join, so a record meets the index once.
    media = t.multimedia.groupBy("gbifID", "type", "format").agg(F.count(F.lit(1)).alias("n"))
    routed = stored(index.join(media, "gbifID", "left"), "media-types")
    records = routed.groupBy("datasetKey", "gbifID").agg(F.max(F.col("n").isNotNull()).alias("media"))
    shares = records.groupBy("datasetKey").agg((F.count_if("media") / F.count(F.lit(1))).alias("share_with_media"))
    counts = routed.where("n is not null").groupBy("datasetKey", "type", "format").agg(F.sum("n").alias("n_media"))
    return counts.join(shares, "datasetKey").select("datasetKey", "type", "format", "n_media", "share_with_media")


def find_extension_orphans(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    index = write_bucketed(id_index(t.occurrence).select("gbifID"), f"{shared_dir(spark, 'id-index')}/ids", "gbifID")
    return orphan_counts({"verbatim": t.verbatim, "multimedia": t.multimedia}, index)


def list_datasets_with_media(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return datasets_with_media(route(t.multimedia.select("gbifID"), id_index(t.occurrence)))


def contested_record_ids(spark: SparkSession, root: str) -> DataFrame:
    """Record ids that several datasets claim: each claim's first and last line, and the publisher to tell."""
    t = Tables(spark, root)
    claims = (validate_keys(t.occurrence.select("gbifID", "datasetKey", *ORDER))[0].repartition("gbifID").groupBy("gbifID", "datasetKey")
              .agg(F.min(F.struct(*ORDER)).alias("first"), F.max(F.struct(*ORDER)).alias("last")))
    claim = F.struct("datasetKey", "first", "last")
    contested = claims.groupBy("gbifID").agg(F.collect_list(claim).alias("claims")).where(F.size("claims") > 1)  # at most one for each dataset
    contested = contested.select("gbifID", F.explode("claims").alias("c")).select("gbifID", "c.*")
    publishers = (t.dataset.select(F.col("key").alias("datasetKey"), F.col("publishingOrganizationKey").alias("key"))
                  .join(t.organization.select("key", F.col("title").alias("publisher"), "email"), "key", "left").drop("key"))
    return contested.join(publishers, "datasetKey", "left").select(
        "gbifID", "datasetKey", *[F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in ("first", "last") for c in ORDER], "publisher", "email")
