"""Landing-file readers and the file stream on small hand-made files."""

import datetime as dt
import json
import os
import shutil

from pyspark.sql import functions as F

from martkit.jobs import ingest as loads
from martkit.sources import files
from martkit.sources import landed as L
from martkit.streaming import ingest

ORDER_FIELDS = [f.name for f in L.ENTITIES["orders"]]


def _write(root, rel, text, mode="w"):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode) as fh:
        fh.write(text)
    return path


def _order_line(order_id, status="placed", total="10.00"):
    vals = [order_id, "CU1", "1", "2023-01-01", "2023-01-01 10:00:00", status, "card", total, "0.00", "0.50",
            "2023-01-01 10:00:00", "2023-01-01 10:00:00"]
    return ",".join(vals)


def test_csv_quoting_short_and_extra_fields(spark, tmp_path):
    root = str(tmp_path)
    header = ",".join(ORDER_FIELDS)
    # made-up order lines for the test: quoted comma and quote, a short row, an extra field
    text = "\n".join([header,
                      'A1,"CU, ""x"" ",1,2023-01-01,2023-01-01 10:00:00,placed,card,10.00,0.00,0.50',
                      "A2,CU2",
                      _order_line("A3") + ",extra"]) + "\n"
    _write(root, "landing/orders/2023/01/01/orders_1.csv", text)
    rows = {r.order_id: r for r in files.read_csv_files(spark, root, "orders").collect()}
    assert rows["A1"].customer_id == 'CU, "x" ' and rows["A1"].created_at is None
    assert rows["A2"].customer_id == "CU2" and rows["A2"].store_id is None
    assert rows["A3"].updated_at == "2023-01-01 10:00:00"
    assert rows["A1"]._file == "landing/orders/2023/01/01/orders_1.csv"
    ok, bad = L.load(files.read_csv_files(spark, root, "orders"), "orders")
    assert {r.order_id: r.customer_id for r in ok.collect()}["A1"] == 'CU, "x"'
    assert bad.count() == 0


def test_json_files_rejected_whole(spark, tmp_path):
    root = str(tmp_path)
    good = [{f.name: None for f in L.ENTITIES["customers"]} | {"customer_id": "C1", "first_name": "Ann"},
            {f.name: None for f in L.ENTITIES["customers"]} | {"customer_id": "C2"}]
    _write(root, "landing/customers/2023/01/01/good.json", json.dumps(good))
    # made-up broken files for the test: a repeated key, and bytes that are not UTF-8
    _write(root, "landing/customers/2023/01/02/dup.json", '[{"customer_id": "C3", "customer_id": "C4"}]')
    os.makedirs(os.path.join(root, "landing/customers/2023/01/03"))
    with open(os.path.join(root, "landing/customers/2023/01/03/bad.json"), "wb") as fh:
        fh.write(b'[{"customer_id": "C\xff5"}]')
    rows, bad = files.read_json_files(spark, root, "customers")
    assert sorted(r.customer_id for r in rows.collect()) == ["C1", "C2"]
    assert sorted(r._file for r in bad.collect()) == ["landing/customers/2023/01/02/dup.json",
                                                      "landing/customers/2023/01/03/bad.json"]


def test_stream_loads_each_path_once(spark, tmp_path):
    root, work = str(tmp_path / "in"), str(tmp_path / "out")
    header = ",".join(ORDER_FIELDS)
    _write(root, "landing/orders/2023/01/01/orders_1.csv", "\n".join([header, _order_line("B1"), _order_line("B2")]) + "\n")
    _write(root, "landing/orders/2023/01/02/orders_2.csv", "\n".join([header, _order_line("B3", total="N/A")]) + "\n")

    def run():
        q = ingest.start_ingest(ingest.file_stream(spark, root, "orders", max_files=1), "orders",
                                f"{work}/raw", f"{work}/rejected", f"{work}/chk")
        q.awaitTermination()
        return (sorted(r.order_id for r in ingest.raw_table(spark, f"{work}/raw", "orders").collect()),
                sorted(r.record_id for r in ingest.quarantine_table(spark, f"{work}/rejected").collect()))

    assert run() == (["B1", "B2"], ["B3"])
    assert run() == (["B1", "B2"], ["B3"])          # a restart loads nothing twice
    _write(root, "landing/orders/2023/01/01/orders_1.csv", "\n".join([header, _order_line("B9")]) + "\n")
    assert run() == (["B1", "B2"], ["B3"])          # rewritten in place: not read again
    _write(root, "landing/orders/2023/01/03/orders_1_resend.csv", "\n".join([header, _order_line("B1")]) + "\n")
    assert run() == (["B1", "B1", "B2"], ["B3"])    # re-delivered under a new name: loaded


def test_stream_upsert_independent_of_arrival_order(spark, tmp_path):
    import datetime as dt
    import pyarrow as pa
    import pyarrow.parquet as pq
    from martkit.streaming import upsert

    t = dt.datetime(2023, 1, 1)
    versions = [("O1", "placed", t, "f1"), ("O1", "shipped", t + dt.timedelta(hours=1), "f2"),
                ("O2", "placed", t, "f1"), ("O1", "delivered", t + dt.timedelta(hours=2), "f3"),
                ("O2", "cancelled", None, "f3"), ("O3", "placed", t, "f2"), ("O3", "PLACED", t, "f3")]
    schema = pa.schema([("order_id", pa.string()), ("order_status", pa.string()),
                        ("updated_at", pa.timestamp("us")), ("_file", pa.string())])

    def run(order, label):
        src = tmp_path / f"src_{label}"
        src.mkdir()
        for i, idx in enumerate(order):
            path = src / f"v{i:02d}.parquet"
            pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, versions[idx]))], schema), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        stream = spark.readStream.schema("order_id string, order_status string, updated_at timestamp_ntz, "
                                         "_file string").option("maxFilesPerTrigger", 2).parquet(str(src))
        q = upsert.start_upsert(stream, ["order_id"], ["updated_at", "_file"], str(tmp_path / f"log_{label}"),
                                str(tmp_path / f"chk_{label}"))
        q.awaitTermination()
        cols = ["order_id", "order_status", "updated_at", "_file"]
        return sorted(tuple(r) for r in upsert.current_table(spark, str(tmp_path / f"log_{label}"),
                                                             ["order_id"], cols).collect())

    forward = run(range(len(versions)), "forward")
    backward = run(reversed(range(len(versions))), "backward")
    assert forward == backward
    cols = ["order_id", "order_status", "updated_at", "_file"]
    log = str(tmp_path / "log_forward")
    base = str(tmp_path / "base")
    upsert.compact(spark, log, ["order_id"], cols, base)
    assert sorted(tuple(r) for r in upsert.current_table(spark, log, ["order_id"], cols, base).collect()) == forward
    # a micro-batch logged after the compaction still wins over the base
    last = ingest.read_batches(spark, log).agg(F.max("_batch")).first()[0]
    later = spark.createDataFrame([("O2", "shipped", t + dt.timedelta(days=1), "f9")],
                                  "order_id string, order_status string, updated_at timestamp_ntz, _file string")
    ingest.write_batch_once(later, log, last + 1)
    after = {r.order_id: r.order_status for r in upsert.current_table(spark, log, ["order_id"], cols, base).collect()}
    assert after == {"O1": "delivered", "O2": "shipped", "O3": "PLACED"}
    assert [r[1] for r in forward] == ["delivered", "placed", "PLACED"]


def _landed_store(root, day, name, store_id):
    """A made-up CSV file of the stores entity with one row."""
    folder = root / "landing" / "stores" / day
    folder.mkdir(parents=True, exist_ok=True)
    fields = [f.name for f in L.ENTITIES["stores"]]
    (folder / name).write_text(",".join(fields) + "\n" + ",".join([store_id] + [""] * (len(fields) - 1)) + "\n")
    return folder / name


def test_stream_takes_late_files_and_finishes_a_half_written_batch(spark, tmp_path):
    root = tmp_path / "with a blank"
    _landed_store(root, "2024/03/01", "a.csv", "1")
    late = _landed_store(root, "2024/01/01", "b.csv", "2")
    month_ago = late.stat().st_mtime - 40 * 86400
    os.utime(late, (month_ago, month_ago))

    def run(raw, checkpoint):
        stream = ingest.file_stream(spark, str(root), "stores", max_files=1)
        ingest.start_ingest(stream, "stores", str(tmp_path / raw), str(tmp_path / f"bad_{raw}"), str(tmp_path / checkpoint)).awaitTermination()
        return sorted((r.store_id, r._file) for r in ingest.raw_table(spark, str(tmp_path / raw), "stores").collect())

    expected = [("1", "landing/stores/2024/03/01/a.csv"), ("2", "landing/stores/2024/01/01/b.csv")]
    assert run("raw", "c1") == expected
    # what an attempt leaves that died while its files were being moved into place: part of the rows, no mark
    part = next((tmp_path / "raw" / "_batch=0").glob("*/part-*.parquet"))
    half = tmp_path / "raw2" / "_batch=0" / "_attempt=dead"
    half.mkdir(parents=True)
    shutil.copy(part, half)
    assert run("raw2", "c2") == expected


def test_a_final_newline_does_not_pass_for_a_number(spark):
    from martkit.functions import parsing
    row = spark.createDataFrame([("12\n", "2024-01-01\n")], "n string, d string").select(
        parsing.to_integer(F.col("n")), parsing.to_decimal(F.col("n")), parsing.to_date(F.col("d"))).first()
    assert tuple(row) == (None, None, None)


def test_a_first_watermark_run_keeps_rows_without_a_mark(spark):
    from martkit.operators.merge import newer_than_target
    rows = spark.createDataFrame([(1, None), (2, dt.datetime(2024, 1, 1))], "k int, updated_at timestamp_ntz")
    assert newer_than_target(rows, None, "updated_at").count() == 2
    assert newer_than_target(rows, rows, "updated_at").count() == 0


def test_landed_files_are_listed(spark, tmp_path):
    root = tmp_path / "a b"
    for name, text in (("landing/orders/2023/01/01/x.csv", "id\n1\n"), ("landing/orders/y.txt", "note"), ("landing/orders/empty.csv", "")):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text)
    assert {(r["path"], r["length"]) for r in files.list_files(spark, str(root)).collect()} == {
        ("landing/orders/2023/01/01/x.csv", 5), ("landing/orders/y.txt", 4)}
    assert files.list_files(spark, str(root), "*.csv").count() == 1


def test_json_files_are_refused_one_by_one(spark, tmp_path):
    sound = '[{"customer_id": "C1", "created_at": "2023-01-01 10:00:00"}, {"customer_id": "C2", "created_at": "soon"}]'
    # files damaged on purpose, each in one way
    faults = {"syntax": sound[:-1], "octal": sound.replace('"C1"', "017"), "duplicate_key": sound.replace("{", '{"customer_id": "C0", ', 1), None: sound}
    for reason, text in faults.items():
        _write(str(tmp_path), f"landing/customers/2023/01/01/{reason}.json", text)
    _write(str(tmp_path), "landing/orders/2023/01/01/none.json", "[]")
    with open(tmp_path / "landing/customers/2023/01/01/utf8.json", "wb") as fh:
        fh.write(sound.encode().replace(b"C1", b"\xff"))
    for entity in ("products", "stores", "order_items", "suppliers"):
        os.makedirs(tmp_path / "landing" / entity)
    found = {r.path.split("/")[-1]: tuple(r)[1:] for r in loads.load_json_landing(spark, str(tmp_path)).collect()}
    assert found == {f"{r}.json": ("customers", r, 0, 0) for r in ("syntax", "octal", "duplicate_key", "utf8")} | {
        "None.json": ("customers", None, 1, 1), "none.json": ("orders", None, 0, 0)}


def test_json_files_are_parsed_once_for_all_results(spark, tmp_path):
    _write(str(tmp_path), "landing/stores/2023/01/01/a.json", '[{"store_id": "1"}, null]')
    for part in files.read_json_files(spark, str(tmp_path), "stores"):
        assert not any(f.endswith(".json") for f in part.inputFiles())
    assert {r.store_id for r in files.read_json_files(spark, str(tmp_path), "stores")[0].collect()} == {"1", None}


def test_many_files_are_listed_by_few_tasks(spark, tmp_path):
    paths = [_write(str(tmp_path), f"{i}/a.txt", "x\n") for i in range(40)]
    context = spark.sparkContext
    context.setJobGroup("listing", "listing")
    try:
        read = spark.read.text(paths)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and all(tracker.getStageInfo(s).numTasks <= 32 for s in stages)
    assert read.count() == 40
