"""Stores, landing, streams, upserts and the medallion plans."""

from __future__ import annotations

import csv
import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from riskmart import jobs
from riskmart.operators import bureau
from riskmart.plans import refresh, upsert
from riskmart.schemas import APPLICANT_ATTRIBUTES, LOAN_LEDGER
from riskmart.sources.store import read_months, read_store, write_months
from riskmart.sources.tables import read_table
from riskmart.streaming import ledger_ingest

D = dt.date


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="riskmart-test-")


def test_rerun_replaces_month_and_empty_month(spark):
    path = os.path.join(_scratch(), "t")
    schema = "v int, snapshot_date date"
    first = spark.createDataFrame([(1, D(2024, 1, 1)), (2, D(2024, 2, 1))], schema)
    write_months(first, path, [D(2024, 1, 1), D(2024, 2, 1)])
    again = spark.createDataFrame([(3, D(2024, 1, 1))], schema)
    counts = write_months(again, path, [D(2024, 1, 1), D(2024, 2, 1)])
    assert counts == {D(2024, 1, 1): 1, D(2024, 2, 1): 0}
    got = sorted(tuple(r) for r in read_store(spark, path, first.schema).collect())
    assert got == [(3, D(2024, 1, 1))]


def test_rerun_empties_partition_of_vanished_model(spark):
    path = os.path.join(_scratch(), "t")
    schema = "v int, model_id string, snapshot_date date"
    jan, feb = D(2024, 1, 1), D(2024, 2, 1)
    old = spark.createDataFrame([(1, "a", jan), (2, "b c=%", jan), (3, "a", feb)], schema)
    write_months(old, path, extra_partitions=("model_id",), whole=True)
    new = spark.createDataFrame([(4, "a", jan)], schema)
    assert write_months(new, path, [jan], extra_partitions=("model_id",)) == {jan: 1}
    stored = read_store(spark, path, old.schema)
    assert sorted(map(tuple, stored.collect())) == [(3, "a", feb), (4, "a", jan)]
    write_months(new, path, extra_partitions=("model_id",), whole=True)
    assert [tuple(r) for r in read_store(spark, path, old.schema).collect()] == [(4, "a", jan)]


def test_files_follow_the_amount_of_data(spark):
    path = os.path.join(_scratch(), "t")
    months = [D(2024, m, 1) for m in range(1, 5)]
    rows = spark.createDataFrame([(i, months[i % 4]) for i in range(400)], "v int, snapshot_date date")
    write_months(rows.repartition(16), path, months)
    assert len(read_store(spark, path, rows.schema).inputFiles()) == 4


def test_jobs_rerun_on_one_path(spark, data_root, tmp_path):
    """A second run over other input leaves just the rows of that input."""
    folder, other, target = os.path.join(data_root, "sf0.001"), str(tmp_path / "in"), str(tmp_path / "out")
    ledger = read_table(spark, folder, "loan_ledger")
    ledger.where(F.col("snapshot_date") < "2024-01-01").write.parquet(f"{other}/loan_ledger.parquet")
    for job in (jobs.bronze_ledger_landing, jobs.silver_loans, jobs.label_store, jobs.ledger_quality_checks):
        path = os.path.join(target, job.__name__)
        job(spark, folder, path=path).collect()
        again = job(spark, other, path=path)
        fresh = job(spark, other)
        assert again.exceptAll(fresh).count() == 0 == fresh.exceptAll(again).count(), job.__name__


def test_land_csv_file(spark, tmp_path):
    # Names made up for the test.
    rows = [("C1", 'Ann "Annie" Lee, Jr.', "34_", "000-00-0000", "Doctor", D(2024, 1, 1)),
            ("C2", "Zoë\nO'Brien", "5", "#F%$D@*&8", "_______", D(2024, 2, 1))]
    source = str(tmp_path / "in.csv")
    with open(source, "w", newline="") as out:
        csv.writer(out).writerows([[f.name for f in APPLICANT_ATTRIBUTES.fields], *rows])
    landed = jobs.land_csv(spark, source, "applicant_attributes", str(tmp_path / "landed"))
    assert sorted(map(tuple, landed.collect())) == rows


def test_csv_landing_keeps_quotes_and_commas(spark):
    # Names made up for the test, with commas, doubled quotes and accents.
    rows = [("C1", 'Ann "Annie" Lee', "34_", "000-00-0000", "Doctor", D(2024, 1, 1)),
            ("C2", "Smith, Jr., Bo", "", "#F%$D@*&8", "_______", D(2024, 1, 1)),
            ("C3", "Zoë\nO'Brien", None, None, None, D(2024, 2, 1))]
    df = spark.createDataFrame(rows, APPLICANT_ATTRIBUTES)
    path = os.path.join(_scratch(), "bronze_attributes")
    write_months(df, path, [D(2024, 1, 1), D(2024, 2, 1)], fmt="csv")
    back = read_months(spark, path, APPLICANT_ATTRIBUTES, D(2024, 1, 1), D(2024, 2, 1), fmt="csv")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_landing_scan_prunes_months(spark, data_root):
    path = os.path.join(_scratch(), "ledger")
    ledger = read_table(spark, os.path.join(data_root, "sf0.001"), "loan_ledger")
    write_months(ledger, path)
    plan = read_months(spark, path, LOAN_LEDGER, D(2024, 1, 1), D(2024, 1, 1)).select(
        "loan_id")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "ReadSchema: struct<loan_id:string>" in plan


def _split_files(spark, df, folder, n):
    for i in range(n):
        df.where(F.abs(F.xxhash64("loan_id", "ingested_at")) % n == i).coalesce(1).write.parquet(
            os.path.join(folder, f"part{i}"))


def test_stream_ingest_restart_drops_redeliveries(spark, data_root):
    ledger = read_table(spark, os.path.join(data_root, "odd"), "loan_ledger")
    expected = ledger.distinct().count()
    root = _scratch()
    src, target, ckpt = (os.path.join(root, x) for x in ("src", "landed", "ckpt"))
    os.makedirs(src)
    staging = os.path.join(root, "staging")
    _split_files(spark, ledger, staging, 4)
    files = sorted(os.path.join(dp, f) for dp, _, fs in os.walk(staging) for f in fs
                   if f.endswith(".parquet"))
    for i, f in enumerate(files[:2]):
        os.link(f, os.path.join(src, f"f{i}.parquet"))
    ledger_ingest.ingest(spark, src, target, ckpt, max_files_per_trigger=1)
    partial = ledger_ingest.read_landed(spark, target).count()
    for i, f in enumerate(files[2:], start=2):
        os.link(f, os.path.join(src, f"f{i}.parquet"))
    # A re-delivered copy of an already landed file.
    os.link(files[0], os.path.join(src, "again.parquet"))
    ledger_ingest.ingest(spark, src, target, ckpt, max_files_per_trigger=2)
    landed = ledger_ingest.read_landed(spark, target)
    assert 0 < partial < expected
    assert landed.count() == expected == landed.distinct().count()


def test_upsert_is_order_free_and_idempotent(spark, data_root):
    ledger = read_table(spark, os.path.join(data_root, "odd"), "loan_ledger")
    a = ledger.where(F.abs(F.xxhash64("loan_id", "ingested_at")) % 3 == 0)
    b = ledger.where(F.abs(F.xxhash64("loan_id", "ingested_at")) % 3 != 0)
    one, two = os.path.join(_scratch(), "t1"), os.path.join(_scratch(), "t2")
    for batch in (a, b, a):
        upsert.merge_latest(spark, batch, one)
    for batch in (b, a):
        upsert.merge_latest(spark, batch, two)
    r1 = sorted(map(tuple, upsert.read_current(spark, one).collect()), key=str)
    r2 = sorted(map(tuple, upsert.read_current(spark, two).collect()), key=str)
    assert r1 == r2
    assert len(r1) == ledger.select("loan_id", "snapshot_date").distinct().count()


def test_refreshed_store_equals_a_whole_build(spark, data_root):
    odd = os.path.join(data_root, "odd")
    refreshed, whole = _scratch() + "/store", _scratch()
    first = jobs.late_data_refresh(spark, odd, path=refreshed).collect()
    refresh.build(spark, read_table(spark, odd, "loan_ledger"), whole)

    def assert_equal_stores():
        for name in ("loan_ledger", "silver_loans", "label_store"):
            a, b = spark.read.parquet(f"{refreshed}/{name}"), spark.read.parquet(f"{whole}/{name}")
            assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name

    assert first
    assert_equal_stores()
    again = jobs.late_data_refresh(spark, odd, path=refreshed).collect()
    assert sorted(r[:4] for r in again) == sorted(r[:4] for r in first)
    assert all(r["n_labels_changed"] == 0 for r in again)
    assert_equal_stores()


def test_bureau_reports_gather_known_rows_once_a_history(spark):
    reports = bureau.bureau_report(spark.createDataFrame([], LOAN_LEDGER))
    # a lookup straight into a map that is still to be built would build it for every month of the history
    plan = reports._jdf.queryExecution().analyzed().toString()
    assert "map_from_entries(" in plan and "element_at(map_from_entries(" not in plan


def test_bureau_reports_correct_earlier_ones_but_never_change_them(spark):
    folder = _scratch()

    def deliver(name: str, rows: list[tuple[D, D, float]]) -> str:
        """A ledger of one made-up loan: month, day of landing and amount overdue."""
        ledger = [("LN1", "CUS_0x1", D(2024, 2, 1), 10, m.month - 2, 1000.0, 100.0, 100.0, overdue, 900.0, m,
                   dt.datetime(landed.year, landed.month, landed.day)) for m, landed, overdue in rows]
        data = os.path.join(folder, name)
        columns = ["loan_id", "customer_id", "loan_start_date", "tenure", "installment_num", "loan_amt", "due_amt",
                   "paid_amt", "overdue_amt", "balance", "snapshot_date", "ingested_at"]
        frame = spark.createDataFrame(ledger, ", ".join(f"{c} {LOAN_LEDGER[c].dataType.simpleString()}" for c in columns))
        frame.write.parquet(os.path.join(data, "loan_ledger.parquet"))
        return data

    def reports(data: str) -> dict[int, tuple[str, int]]:
        rows = jobs.bureau_report(spark, data, os.path.join(folder, "reports")).collect()
        return {r.snapshot_date.month: (r.history.rstrip("-"), r.n_corrected) for r in rows}

    on_time = [(D(2024, m, 1), D(2024, m, 2), 0.0) for m in (2, 4)]
    assert reports(deliver("april", on_time)) == {2: ("0", 0), 4: ("0-0", 0)}
    # March arrives in May; the April row is replaced by one that claims to have landed in April
    later = [(D(2024, 3, 1), D(2024, 5, 9), 0.0), (D(2024, 4, 1), D(2024, 4, 3), 100.0), (D(2024, 5, 1), D(2024, 5, 2), 0.0)]
    assert reports(deliver("may", on_time + later)) == {2: ("0", 0), 4: ("0-0", 0), 5: ("0200", 1)}
