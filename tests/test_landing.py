"""Landing coverage and the exactly-once loader."""

import datetime as dt
import glob
import gzip
import os

from tests.fixtures import write_dumps
from viewlens.operators.coverage import expected_hours, missing_hours
from viewlens.sources.dumps import list_landed_files, scan_all_dumps
from viewlens.sources.schemas import DUMP_LINES
from viewlens.streaming import ingest
from viewlens.streaming.ingest import landed_dumps_stream, load_dumps, load_facts, read_facts


def test_expected_and_missing_hours(spark, scratch):
    root = write_dumps(scratch)
    folder = os.path.join(root, "2024-01")
    open(os.path.join(folder, "pageviews-20240101-010000.gz"), "wb").close()
    with open(os.path.join(folder, "pageviews-20240101-020000.gz.part"), "wb") as f:
        f.write(b"partial")
    expected = expected_hours(spark, "2024-01", 3)
    assert expected.count() == 72
    first = expected.orderBy("date", "hour").first()
    assert (first.file_name, first.archive_path) == ("pageviews-20240101-000000.gz", "2024/2024-01/pageviews-20240101-000000.gz")
    missing = missing_hours(expected, list_landed_files(spark, root), "2024-01")
    assert missing.count() == 69
    names = {r.file_name for r in missing.collect()}
    assert "pageviews-20240101-010000.gz" in names and "pageviews-20240101-020000.gz" in names
    assert "pageviews-20240103-000000.gz" not in names


def test_archive_path_follows_each_day(spark):
    rows = expected_hours(spark, "2024-02", 31).where("hour = 0").orderBy("date").collect()
    assert rows[-1].date == dt.date(2024, 3, 2)
    assert rows[-1].archive_path == "2024/2024-03/pageviews-20240302-000000.gz"


def test_loader_takes_each_file_once(spark, scratch):
    root = write_dumps(os.path.join(scratch, "landing"))
    folder = os.path.join(root, "2024-01")
    with open(os.path.join(folder, "pageviews-20240102-050000.gz.part"), "wb") as f:
        f.write(gzip.compress(b"fr Partiel 5 0\n"))
    target = os.path.join(scratch, "facts")
    ckpt = os.path.join(scratch, "ckpt")
    quarantine = os.path.join(scratch, "quarantine")

    load_facts(landed_dumps_stream(spark, root), target, ckpt, quarantine)
    facts = read_facts(spark, target)
    assert facts.count() == 17
    assert spark.read.parquet(quarantine).count() == 5
    assert facts.where("date IS NULL").count() == 1

    load_facts(landed_dumps_stream(spark, root), target, ckpt, quarantine)
    assert read_facts(spark, target).count() == 17

    with gzip.open(os.path.join(folder, "pageviews-20240102-050000.gz"), "wt", encoding="utf-8") as f:
        f.write("fr Tardif 5 0\nfr.m Tardif 6 0\n")
    load_facts(landed_dumps_stream(spark, root), target, ckpt, quarantine)
    facts = read_facts(spark, target)
    assert facts.count() == 19
    late = sorted(tuple(r) for r in facts.where("page = 'Tardif'").select("project", "views", "date", "hour").collect())
    assert late == [("fr", 5, dt.date(2024, 1, 2), 5), ("fr.m", 6, dt.date(2024, 1, 2), 5)]

    load_facts(landed_dumps_stream(spark, root), target, ckpt, quarantine)
    assert read_facts(spark, target).count() == 19


def test_raw_and_table_paths_agree(spark, scratch):
    from viewlens.operators import facts as fx, traffic

    root = write_dumps(scratch)
    raw = scan_all_dumps(spark, root)
    table_dir = os.path.join(scratch, "table")
    raw.write.parquet(table_dir)
    table = spark.read.parquet(table_dir)
    assert traffic.top_pages(fx.to_facts(raw)).collect() == traffic.top_pages(fx.to_facts(table)).collect()
    assert {r.month_dir for r in raw.select("month_dir").distinct().collect()} == {"2024-01"}


def test_stream_stopped_mid_way_resumes_without_duplicates(spark, scratch):
    import time

    from viewlens.streaming.ingest import landed_table_stream

    root = write_dumps(os.path.join(scratch, "landing"))
    table = os.path.join(scratch, "lines")
    scan_all_dumps(spark, root).repartition(4).write.parquet(table)
    target = os.path.join(scratch, "facts")
    ckpt = os.path.join(scratch, "ckpt")

    def start(available_now):
        stream = landed_table_stream(spark, table, files_per_batch=1)
        return load_facts(stream, target, ckpt, available_now=available_now)[0]

    running = start(available_now=False)
    deadline = time.time() + 120
    while (running.lastProgress is None or running.lastProgress["batchId"] < 1) and time.time() < deadline:
        time.sleep(0.2)
    running.stop()
    partial = read_facts(spark, target).count()
    assert 0 < partial <= 17
    start(available_now=True)
    assert read_facts(spark, target).count() == 17
    start(available_now=True)
    assert read_facts(spark, target).count() == 17


def test_ingest_incremental_from_gzip(spark, scratch):
    from viewlens.streaming.ingest import ingest_incremental

    root = write_dumps(os.path.join(scratch, "landing"))
    table = os.path.join(scratch, "warehouse")
    first = ingest_incremental(spark, root, table, os.path.join(scratch, "ckpt"))
    assert first.count() == 17
    again = ingest_incremental(spark, root, table, os.path.join(scratch, "ckpt"))
    assert again.count() == 17
    assert spark.read.parquet(os.path.join(table, "quarantine")).count() == 5


def test_load_gathers_each_date_before_it_sorts(spark, scratch):
    landed = dt.datetime(2025, 3, 3)
    rows = [("2025-03", f"pageviews-2025030{1 + i % 2}-000000.gz", landed, f"fr P{i} {i} 0") for i in range(80)]
    load_dumps(spark.createDataFrame(rows, DUMP_LINES).repartition(4), f"{scratch}/t")
    for day in (1, 2):
        assert len(glob.glob(f"{scratch}/t/loads/*/is_fact=true/date=2025-03-0{day}/*.parquet")) == 1


def test_load_gathers_rejected_lines(spark, scratch):
    landed = dt.datetime(2025, 3, 3)
    rows = [("2025-03", "pageviews-20250301-000000.gz", landed, f"fr P{i} none 0") for i in range(40)]
    load_dumps(spark.createDataFrame(rows, DUMP_LINES).repartition(4), f"{scratch}/t")
    assert len(glob.glob(f"{scratch}/t/loads/*/is_fact=false/date=*/*.parquet")) == 1


def test_load_splits_a_long_date_evenly(spark, scratch, monkeypatch):
    """Also where all its lines are equal and lie in one part of the landing table."""
    monkeypatch.setattr(ingest, "LINES_A_TASK", 1000)
    rows = [("2025-03", "pageviews-20250301-000000.gz", dt.datetime(2025, 3, 3), "fr P 1 0")] * 4000
    load_dumps(spark.createDataFrame(rows, DUMP_LINES).coalesce(1), f"{scratch}/t")
    files = glob.glob(f"{scratch}/t/loads/*/is_fact=true/date=2025-03-01/*.parquet")
    sizes = [spark.read.parquet(f).count() for f in files]
    assert len(sizes) == 4 and sum(sizes) == 4000
    assert max(sizes) < 1200
