"""Round trips through files: delimited text, split files, archives, text scans, index lines."""

import json
import os
import tarfile
import tempfile
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from occspark.operators import sequence
from occspark.operators.indexes import code_index, split_summary
from occspark.operators.routing import id_index
from occspark.plans import split as split_plan
from occspark.plans import split_state
from occspark.plans.split import append_split, read_id_index, refresh_split, split_core, split_folders
from occspark.session import shared_dir
from occspark.sinks.commits import committed
from occspark.sinks.delimited import export_delimited, load_delimited
from occspark.sinks.split import part_files, read_assembled, tsv_line, write_lines
from occspark.sinks.stage import materialize, read_stage
from occspark.sources import records
from occspark.sources.archives import load_dataset_archives, scan_archives
from occspark.sources.documents import read_index, scan_sidecars
from occspark.sources.text import import_with_positions, scan_core, scan_extension

K1 = "aaaaaaaa-0000-4000-8000-00000000000a"
K2 = "bbbbbbbb-0000-4000-8000-00000000000b"

# Made-up awkward text for the round trip: null vs empty, quotes, tabs, line breaks, padding, non-Latin.
AWKWARD = [None, "", '""', 'say "hi"', "tab\tinside", "line\nbreak", "  padded  ", "Фёдор 北京", '"', "\\N", ",", "a\rb", "a\r\nb", "\r", "\u0000"]


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_delimited_round_trip(spark):
    rows = [(i, v, AWKWARD[-1 - i]) for i, v in enumerate(AWKWARD)]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    path = f"{shared_dir(spark, 'test')}/out"
    export_delimited(df, path, "\t", order=["id"])
    back = load_delimited(spark, path, df.schema, "\t")
    assert sorted(back.collect(), key=lambda r: r["id"]) == sorted(df.collect(), key=lambda r: r["id"])
    first = open(part_files(_local(path))[0], encoding="utf-8").readline()
    assert first == "id\ta\tb\n"
    scan = scan_core(spark, path, dialect="quoted")
    assert scan.header == ["id", "a", "b"] and scan.malformed.count() == 0
    assert {int(r["id"]): (r["a"], r["b"]) for r in scan.rows.collect()} == {r[0]: r[1:] for r in rows}
    assert sorted(r["pos"] for r in scan.rows.collect()) == list(range(1, len(rows) + 1))


def test_one_quoted_file_is_read_by_many_tasks(spark, monkeypatch):
    rows = [(i, AWKWARD[i % len(AWKWARD)], "line one\nline \"two\"\n" * (i % 7) + "x" * (i % 40)) for i in range(3000)]
    rows[1500] = (1500, "a\nlong " * 2000, "spans several blocks")
    df = spark.createDataFrame(rows, "id long, a string, b string")
    path = f"{shared_dir(spark, 'test')}/out"
    export_delimited(df, path, ",", order=["id"], partitions=1)
    monkeypatch.setattr(records, "BROADCAST_BLOCKS", 0)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
        assert len(part_files(_local(path))) == 1
        found = records.quoted_records(spark, path)
        assert found.select("_start").distinct().count() > 20
        shuffled = import_with_positions(spark, path, df.schema, ["a"]).orderBy("pos").collect()
        monkeypatch.undo()
        assert import_with_positions(spark, path, df.schema, ["a"]).orderBy("pos").collect() == shuffled
        assert sorted(map(tuple, load_delimited(spark, path, df.schema, ",").collect())) == sorted(rows, key=lambda r: r[0])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r["pos"], r["id"], r["a"], r["b"]) for r in shuffled] == [(i + 1, i, a or None, b) for i, a, b in rows]


def test_a_quote_that_is_never_closed_is_one_malformed_record(spark):
    path = f"{shared_dir(spark, 'test')}/open.txt"
    with open(_local(path), "w") as file:  # made up, damaged on purpose
        file.write('id\ta\n1\tone\n2\t"two\n3\tthree\n')
    scan = scan_core(spark, path, dialect="quoted")
    assert [(r["pos"], r["id"]) for r in scan.rows.orderBy("pos").collect()][:1] == [(1, "1")]
    assert scan.rows.count() == 2


def test_split_files(spark):
    cols = "gbifID long, download int, line_no long, datasetKey string, collectionCode string, institutionCode string, note string"
    rows = [(i, 1 + i // 20, i, [K1, K2, K1, "bad", None][i % 5], "c", "i", f'n"{i}\t') for i in range(60)]
    rows.append(rows[0])   # a repeated line
    core = spark.createDataFrame(rows, cols)
    out = split_core(spark, core)
    valid = [r for r in rows if r[3] in (K1, K2)]
    for key in (K1, K2):
        folder = os.path.join(_local(split_folders(spark, out.folder, "occurrence")[0]), f"datasetKey={key}")
        lines = read_assembled(folder)
        assert lines[0] == "\t".join(core.columns)            # exactly one header, first
        assert lines.count(lines[0]) == 1
        expected = sorted((r for r in valid if r[3] == key), key=lambda r: (r[1], r[2]))
        assert [int(line.split("\t")[0]) for line in lines[1:]] == [r[0] for r in expected]
        assert all(line.split("\t")[6].startswith('n"') for line in lines[1:])
    seqs = out.rows.filter(F.col("datasetKey") == K1).orderBy("seq").collect()
    assert [r["seq"] for r in seqs] == list(range(1, len(seqs) + 1))
    assert out.summary["n_valid"] + out.summary["n_rejected"] == len(rows)
    assert out.rows.count() == len(valid)


def _files(spark, out, member="occurrence"):
    """All lines of each dataset's file, or of the quarantine."""
    found = {}
    for folder in split_folders(spark, out, member):
        for sub in sorted(os.listdir(_local(folder))) if member == "occurrence" else [""]:
            if sub.startswith("datasetKey=") or not sub:
                found.setdefault(sub[11:], []).extend(read_assembled(os.path.join(_local(folder), sub)))
    return found


def test_append_equals_one_split_after_any_stop(spark, monkeypatch):
    cols = "gbifID long, download int, line_no long, datasetKey string, collectionCode string, institutionCode string"
    rows = [(i, 1 + i // 20, i, [K1, K2, "bad"][i % 3] if i < 40 else [K1, K1.upper(), None][i % 3], "c", "i") for i in range(60)]
    rows += [(100, 4, 1, "only rejects", "c", "i")]
    core = spark.createDataFrame(rows, cols)
    side = spark.createDataFrame([(d, "metadata.xml", None, bytes([d])) for d in (1, 3, 4, 5)] + [(3, f"dataset/{K1}.xml", K1, b"x")],
                                 "download int, path string, datasetKey string, content binary")
    whole, out = shared_dir(spark, "test"), shared_dir(spark, "test")
    split_core(spark, core, whole)
    split_core(spark, core.where("download < 3"), out, side.where("download < 3"))
    for step in ("write_split", "write_quarantine", "write_index_tables", "store_ids", "commit"):
        with monkeypatch.context() as patched:
            def stop(*args, **named):
                raise KeyboardInterrupt
            patched.setattr(f"occspark.plans.split.{step}", stop)
            with pytest.raises(KeyboardInterrupt):
                append_split(spark, core.where("download = 3"), side.where("download = 3"), out)
    for download in (3, 3, 4, 4, 5, 5):  # the last has a document, but no rows
        again = append_split(spark, core.where(F.col("download") == download), side.where(F.col("download") == download), out)
    expected = sorted(map(tuple, spark.read.parquet(*split_folders(spark, whole, "rows")).select(again.columns).collect()))
    assert sorted(map(tuple, again.collect())) == expected
    assert _files(spark, out) == _files(spark, whole)
    assert _files(spark, out, "occurrence_error") == _files(spark, whole, "occurrence_error")
    kept = {r["path"]: bytes(r["content"]) for r in spark.read.parquet(*split_folders(spark, out, "sidecars")).collect()}
    assert kept == {"metadata.xml": b"\x01", "metadata.3.xml": b"\x03", "metadata.4.xml": b"\x04", "metadata.5.xml": b"\x05", f"dataset/{K1}.xml": b"x"}


def test_many_appends_keep_the_indexes_of_all_rows(spark, monkeypatch):
    monkeypatch.setattr(split_state, "MERGE_AFTER", 2)
    cols = "gbifID long, download int, line_no long, datasetKey string, collectionCode string, institutionCode string"
    rows = [((7 * i) % 50, 1 + i // 15, i, [K1, K2, "bad"][i % 3], ["a", "b:c", "", None][(i + i // 15) % 4], "i" * (i // 40)) for i in range(105)]
    core = spark.createDataFrame(rows, cols)
    out = shared_dir(spark, "test")
    split_core(spark, core.where("download = 1"), out)
    for download in range(2, 8):
        with monkeypatch.context() as patched:
            patched.setattr(split_plan, "id_index", None)
            append_split(spark, core.where(F.col("download") == download), None, out)
    assert sorted(map(tuple, read_id_index(spark, out).collect())) == sorted(map(tuple, id_index(core).collect()))
    batches = [f for _, f in committed(spark, out)]
    assert [os.path.exists(f"{_local(f)}/ids") for f in batches] == [True, False, False, True, False, False, True]
    for kind, column in split_state.CODES.items():
        lines = {r["value"] for r in spark.read.text(f"{batches[-1]}/index/kind={kind}").collect()}
        assert lines == {f"{r[column]}:{'|'.join(r['datasetKeys'])}" for r in code_index(core, column).collect()}
    whole = split_core(spark, core).summary
    assert whole == json.load(open(f"{_local(batches[-1])}/summary.json")) == split_summary(core).first().asDict()


def test_wide_rows_are_sorted_once(spark, monkeypatch):
    core = spark.createDataFrame([(i, 1, i, K1, "c", "i", "wide") for i in range(50)],
                                 "gbifID long, download int, line_no long, datasetKey string, collectionCode string, institutionCode string, note string")
    sorts = []
    sort = type(core).repartitionByRange
    monkeypatch.setattr(type(core), "repartitionByRange", lambda self, *a: sorts.append(self) or sort(self, *a))
    assert split_core(spark, core).rows.count() == 50
    assert len([s for s in sorts if not s.where("_rank = 1").isEmpty()]) == 1   # the other one sorts rejected rows


def test_refresh_moves_and_updates_records(spark):
    cols = "gbifID long, download int, line_no long, datasetKey string"
    current = spark.createDataFrame([(1, 1, 1, K1), (2, 1, 2, K1), (3, 1, 3, K1), (3, 1, 4, K1)], cols)
    later = spark.createDataFrame([(2, 3, 1, K2), (3, 3, 2, K1), (4, 3, 3, K2), (1, 3, 4, "bad")], cols)
    out = shared_dir(spark, "test")
    found = {r["gbifID"]: (r["change"], r["previous_key"], r["line_no"]) for r in refresh_split(spark, current, later, out).collect()}
    assert found == {1: ("kept", K1, 1), 2: ("moved", K1, 1), 3: ("updated", K1, 2), 4: ("added", None, 3)}
    files = {k: read_assembled(os.path.join(_local(out), "occurrence", f"datasetKey={k}")) for k in (K1, K2)}
    assert [line.split("\t")[0] for line in files[K1]] == ["gbifID", "1", "3"]
    assert [line.split("\t")[0] for line in files[K2]] == ["gbifID", "2", "4"]
    assert len(read_assembled(os.path.join(_local(out), "occurrence_error"))) == 2


def test_a_refresh_shuffles_wide_rows_once_by_id(spark, monkeypatch):
    core = spark.range(60).selectExpr("id % 50 as gbifID", "1 as download", "id as line_no", f"'{K1}' as datasetKey", "'wide' as note")
    written, write = [], split_plan.write_split
    monkeypatch.setattr(split_plan, "write_split", lambda rows, *a, **k: written.append(rows) or write(rows, *a, **k))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert refresh_split(spark, core, core.limit(0), shared_dir(spark, "test")).count() == 50
        plan = written[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 2   # the rows and the ids of their last lines


def test_many_archives_are_read_by_few_tasks(spark, tmp_path):
    for n in range(20):
        with zipfile.ZipFile(tmp_path / f"k{n}.zip", "w") as archive:
            archive.writestr("occurrence.txt", f"line_no\tgbifID\tdownload\n1\t{n}\t3\n")
            archive.writestr("verbatim.txt", f"gbifID\n{n}\n{n}\n")
    (tmp_path / "notes.txt").write_text("no archive")
    assert scan_archives(spark, str(tmp_path)).rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(tuple(r) for r in load_dataset_archives(spark, str(tmp_path)).collect()) == sorted((f"k{n}", n, 3, 1, 2, 0) for n in range(20))


def test_stage_tables_are_replaced_and_found_again(spark):
    root = shared_dir(spark, "test")
    materialize(spark.range(3), root, "numbers")
    materialize(spark.range(5), root, "numbers")
    assert read_stage(spark.newSession(), root, "numbers").count() == 5


def test_sidecars_read_the_same_by_any_name_of_the_folder(spark, tmp_path):
    (tmp_path / "d" / "dataset").mkdir(parents=True)
    (tmp_path / "d" / "meta.xml").write_bytes(b"<m/>")
    (tmp_path / "d" / "dataset" / f"{K1}.xml").write_bytes(b"<d/>")
    expected = {("meta.xml", None, b"<m/>"), (f"dataset/{K1}.xml", K1, b"<d/>")}
    for name in (f"{tmp_path}/d", f"file:{tmp_path}/d/", os.path.relpath(tmp_path / "d")):
        assert {(r["path"], r["datasetKey"], bytes(r["content"])) for r in scan_sidecars(spark, name, 1).collect()} == expected


def test_a_folder_of_parts_reads_back_every_row(spark):
    core = spark.createDataFrame([(i, f"k{i}") for i in range(1000)], "gbifID long, datasetKey string")
    path = f"{shared_dir(spark, 'test')}/parts"
    write_lines(core, path, ["gbifID"], header="gbifID\tdatasetKey", partitions=7, line=tsv_line(core.columns))
    assert len(part_files(_local(path))) > 1
    rows = scan_core(spark, path).rows.collect()
    assert sorted((r["pos"], r["gbifID"]) for r in rows) == [(i + 1, str(i)) for i in range(1000)]
    assert sorted(r["pos"] for r in scan_extension(spark, path).rows.collect()) == list(range(1, 1001))


def _write(text, name):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_scan_core_raw_dialect(spark):
    text = ("gbifID\tdatasetKey\tnote\r\n"
            "1\tk1\tplain\r\n"
            '2\t\t"unclosed quote\r\n'
            "3\tk3\r\n"                       # short row
            "4\tk4\tx\textra\r\n"             # long row
            "5\tk5\tÆgir 北京 cr\rinside\n")
    scan = scan_core(spark, _write(text, "occurrence.txt"))
    assert scan.header == ["gbifID", "datasetKey", "note"]
    got = {r["pos"]: r for r in scan.rows.collect()}
    assert [got[p]["gbifID"] for p in range(1, 6)] == ["1", "2", "3", "4", "5"]
    assert got[2]["datasetKey"] == "" and got[2]["note"] == '"unclosed quote'
    assert got[3]["note"] is None and got[3]["n_fields"] == 2 and got[4]["n_fields"] == 4
    assert got[5]["note"] == "Ægir 北京 cr\rinside"
    assert sorted(r["pos"] for r in scan.malformed.collect()) == [3, 4]


def test_scan_extension(spark):
    text = "gbifID\tx\n10\ta\tb\n11\t\n"
    scan = scan_extension(spark, _write(text, "verbatim.txt"))
    assert scan.header == "gbifID\tx"
    assert [(r["pos"], r["gbifID"], r["raw_line"]) for r in scan.rows.orderBy("pos").collect()] == \
        [(1, "10", "10\ta\tb"), (2, "11", "11\t")]


def test_import_force_null(spark):
    text = 'id,a,b\n1,,""\n2,"",""\n3,"x ""q""",y\n'
    like = spark.createDataFrame([], "id long, a string, b string").schema
    got = import_with_positions(spark, _write(text, "in.csv"), like, ["b"]).orderBy("pos").collect()
    assert [(r["pos"], r["id"], r["a"], r["b"]) for r in got] == \
        [(1, 1, None, None), (2, 2, "", None), (3, 3, 'x "q"', "y")]


def test_read_index_splits_at_last_colon(spark):
    path = _write("x:y:" + K1 + "|" + K2 + "\nBirds, wet:" + K2 + "\n", "codes.txt")
    got = {r["code"]: r["datasetKeys"] for r in read_index(spark, path, "code").collect()}
    assert got == {"x:y": [K1, K2], "Birds, wet": [K2]}


def test_declared_schemas_match_the_tables(spark, data_dir):
    from occspark.sources.schemas import SCHEMAS
    from occspark.sources.tables import Tables
    for sf in ("sf0.001", "sf0.01"):
        root = os.path.join(data_dir, sf)
        for name in SCHEMAS:
            declared = getattr(Tables(spark, root), name)
            assert declared.schema == spark.read.parquet(f"{root}/{name}.parquet").schema, (sf, name)


def test_more_lines_are_written_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(sequence, "TASK_ROWS", 20)
    rows = spark.range(600).select(F.col("id").alias("gbifID"), F.lit(K1).alias("datasetKey"))
    path = write_lines(rows, f"{shared_dir(spark, 'test')}/core.txt", ["gbifID"], header="gbifID\tdatasetKey", line=tsv_line(rows.columns))
    assert len(part_files(_local(path))) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted((r["pos"], int(r["gbifID"])) for r in scan_core(spark, path).rows.collect()) == [(n + 1, n) for n in range(600)]


def test_no_task_sorts_most_of_the_extension_lines(spark, monkeypatch):
    monkeypatch.setattr(sequence, "TASK_ROWS", 20)
    lines = spark.range(600).select("id", F.concat_ws("\t", "id", F.lit("text")).alias("line"))
    path = write_lines(lines, f"{shared_dir(spark, 'test')}/verbatim.txt", ["id"], header="gbifID\ttext")
    assert max(len(open(part, encoding="utf-8").readlines()) for part in part_files(_local(path))) < 60
    assert sorted((r["pos"], r["raw_line"]) for r in scan_extension(spark, path).rows.collect()) == [(n + 1, f"{n}\ttext") for n in range(600)]


def test_numbering_lines_sorts_no_text(spark):
    scan = scan_extension(spark, _write("gbifID\ttext\n1\ta\n2\tb\n", "verbatim.txt"))
    assert "SortAggregate" not in scan.rows._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["pos"], r["raw_line"]) for r in scan.rows.collect()) == [(1, "1\ta"), (2, "2\tb")]


def _most_tasks(spark, group, job):
    """Run ``job``; return the most tasks that a stage of it had."""
    sc = spark.sparkContext
    sc.setJobGroup(group, group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [tracker.getStageInfo(stage) for job_id in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job_id).stageIds]
    return max(stage.numTasks for stage in stages if stage)


def _many_datasets(spark, download):
    key = F.concat(F.lit("aaaaaaaa-aaaa-aaaa-aaaa-"), F.lpad((F.col("id") % 60).cast("string"), 12, "0"))
    return spark.range(240).select(F.col("id").alias("gbifID"), F.lit(download).alias("download"), F.floor(F.col("id") / 120).alias("line_no"),
                                   key.alias("datasetKey"), F.lit("c").alias("collectionCode"), F.lit("i").alias("institutionCode"))


def _positions_in_files(spark, out):
    """(dataset, position, gbifID) of each line of the files of a split."""
    found = {}
    for folder in split_folders(spark, out, "occurrence"):
        for sub in sorted(os.listdir(_local(folder))):
            if sub.startswith("datasetKey="):
                found.setdefault(sub[11:], []).extend(read_assembled(os.path.join(_local(folder), sub)))
    return sorted((key, n, int(line.split("\t")[0])) for key, lines in found.items() for n, line in enumerate(lines[1:], 1))


def test_split_work_does_not_grow_with_its_folders(spark):
    out = shared_dir(spark, "test")
    assert _most_tasks(spark, "split", lambda: split_core(spark, _many_datasets(spark, 1), out)) < 60
    # Two lines of a dataset share each place.
    assert sorted((r["datasetKey"], r["seq"], r["gbifID"]) for r in split_plan.read_split(spark, out).collect()) == _positions_in_files(spark, out)


def test_append_work_does_not_grow_with_its_folders(spark):
    out = shared_dir(spark, "test")
    split_core(spark, _many_datasets(spark, 1), out)
    assert _most_tasks(spark, "append", lambda: append_split(spark, _many_datasets(spark, 2), None, out)) < 60
    assert sorted((r["datasetKey"], r["seq"], r["gbifID"]) for r in split_plan.read_split(spark, out).collect()) == _positions_in_files(spark, out)


def test_a_dataset_folder_gets_one_file_from_each_task(spark):
    out = shared_dir(spark, "test")
    split_core(spark, _many_datasets(spark, 1), out)
    for folder in split_folders(spark, out, "occurrence"):
        held = [os.path.join(_local(folder), sub) for sub in os.listdir(_local(folder)) if sub.startswith("datasetKey=")]
        assert len(held) == 60
        assert all(sorted(os.listdir(sub)) == [os.path.basename(part) for part in part_files(sub)] for sub in held)
