import os

import pytest

from tracklink.operators.parcels import load_parcels
from tracklink.sources.manifests import manifest_rows, read_manifest_folder


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_columns_by_header_name_per_file(spark, workdir):
    _write(workdir, "a.csv", ["parcel_number;parcel_reference1;recipient_zip", "0001;100_i1;1000AA",
                               "0002;101_i3;2000 BB"])
    _write(workdir, "b.csv", ["recipient_zip;weight;parcel_reference1;parcel_number", "1000AA;2;100_i2;0008",
                               "5000EE;1;0106_i7;"])
    _write(workdir, "notes.txt", ["not a manifest"])
    rows = manifest_rows(read_manifest_folder(spark, workdir)).collect()
    got = {(r.file_name, r.line_no): (r.parcel_number, r.parcel_ref, r.recipient_zip) for r in rows}
    assert got == {
        ("a.csv", 2): ("0001", "100_i1", "1000AA"),
        ("a.csv", 3): ("0002", "101_i3", "2000 BB"),
        ("b.csv", 2): ("0008", "100_i2", "1000AA"),
        ("b.csv", 3): (None, "0106_i7", "5000EE"),
    }


def test_quotes_tokens_and_spaces(spark, workdir):
    _write(workdir, "q.csv", [
        "parcel_number;parcel_reference1;recipient_zip",
        '0003;"3_""x"";y";NA',
        "0004; 7_1 ;n/a",
        "0005;nan;na",
        '0006;"";""',
    ])
    rows = {r.line_no: r for r in manifest_rows(read_manifest_folder(spark, workdir)).collect()}
    assert rows[2].parcel_ref == '3_"x";y' and rows[2].recipient_zip is None
    assert rows[3].parcel_ref == " 7_1 " and rows[3].recipient_zip is None
    assert rows[4].parcel_ref is None and rows[4].recipient_zip == "na"
    assert rows[5].parcel_ref is None and rows[5].recipient_zip is None


def test_empty_folder_and_header_only(spark, workdir):
    empty = os.path.join(workdir, "empty")
    os.makedirs(empty)
    assert manifest_rows(read_manifest_folder(spark, empty)).count() == 0
    assert load_parcels(manifest_rows(read_manifest_folder(spark, empty))).columns[-2:] == ["order_id", "item_refs"]
    _write(workdir, "h.csv", ["parcel_number;parcel_reference1;recipient_zip"])
    assert manifest_rows(read_manifest_folder(spark, workdir)).count() == 0


def test_missing_required_column_names_the_file(spark, workdir):
    _write(workdir, "good.csv", ["parcel_number;parcel_reference1;recipient_zip", "1;2;3"])
    _write(workdir, "bad.csv", ["parcel_number;recipient_zip", "1;3"])
    with pytest.raises(ValueError, match="bad.csv"):
        manifest_rows(read_manifest_folder(spark, workdir))


@pytest.mark.parametrize("broadcast", [True, False], ids=["broadcast", "shuffle"])
def test_line_numbers_survive_split_files(spark, workdir, broadcast):
    lines = ["parcel_number;parcel_reference1;recipient_zip"] + [
        f"{i:014d};{1000 + i}_x;{i % 97:04d}AB" for i in range(20000)
    ]
    _write(workdir, "big.csv", lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    if not broadcast:
        # The split table joins the lines by a shuffle, as it does when there are very many files.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        rows = manifest_rows(read_manifest_folder(spark, workdir))
        got = {r.line_no: r.parcel_number for r in rows.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert len(got) == 20000
    assert all(got[i + 2] == f"{i:014d}" for i in range(20000))


def test_file_names_are_taken_literally(spark, workdir):
    names = ["plain.csv", "export (1).csv", "export[2].csv", "a+b.csv", "50%25.csv"]
    for k, name in enumerate(names):
        _write(workdir, name, ["parcel_number;parcel_reference1;recipient_zip", f"{k};2;3", ""])
    paths = [os.path.join(workdir, name) for name in names]
    for source in (workdir, paths):
        rows = manifest_rows(read_manifest_folder(spark, source)).where("parcel_number IS NOT NULL").collect()
        assert {r.file_name: r.parcel_number for r in rows} == {name: str(k) for k, name in enumerate(names)}
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_manifest_folder(spark, [*paths, os.path.join(workdir, "gone[1].csv")])


def test_blank_data_lines_are_rows(spark, workdir):
    _write(workdir, "b.csv", ["parcel_number;parcel_reference1;recipient_zip", "1;2;3", "", "4;5;6"])
    rows = manifest_rows(read_manifest_folder(spark, workdir)).orderBy("line_no").collect()
    assert [r.parcel_number for r in rows] == ["1", None, "4"]


def test_a_reference_is_computed_once_per_row(spark):
    from tracklink.operators.parcels import load_parcels

    lines = spark.createDataFrame(
        [("f.csv", 2, "p1", "a_21", "z"), ("f.csv", 3, "p2", "x", "z"), ("f.csv", 4, "p3", None, "z")],
        "file_name STRING, line_no INT, parcel_number STRING, backwards STRING, recipient_zip STRING",
    )
    parcels = load_parcels(lines.selectExpr("* EXCEPT (backwards)", "reverse(backwards) AS parcel_ref"))
    assert parcels._jdf.queryExecution().optimizedPlan().toString().count("reverse(") == 1
    assert [(r.parcel_number, r.order_id, r.item_refs) for r in parcels.collect()] == [("p1", 12, ["a"])]


def test_many_files_are_looked_up_in_few_tasks(spark, workdir):
    most = 4 * spark.sparkContext.defaultParallelism
    paths = [os.path.join(workdir, f"f{k}.csv") for k in range(most + 8)]
    for path in paths:
        with open(path, "w") as file:
            file.write("parcel_number;parcel_reference1;recipient_zip\n")
    spark.sparkContext.setJobGroup(workdir, "read many files")
    lines = read_manifest_folder(spark, paths)
    spark.sparkContext.setJobGroup("", "")
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup(workdir) for stage in tracker.getJobInfo(job).stageIds]
    assert 0 < max(tracker.getStageInfo(stage).numTasks for stage in stages) <= most
    assert lines.count() == len(paths)
