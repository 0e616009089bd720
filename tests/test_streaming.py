"""Streaming jobs over landing folders that receive files in several batches."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from viewlens.operators import facts as fx, traffic
from viewlens.sources.schemas import DUMP_LINES
from viewlens.streaming import daily, ingest, live
from viewlens.streaming.ingest import landed_table_stream

LANDED = dt.datetime(2025, 3, 2, 0, 0, 0)


def _landing(spark, folder, batches):
    """Write each batch of (month_dir, file_name, value) lines as its own Parquet file."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        df = spark.createDataFrame([(m, f, LANDED + dt.timedelta(days=i), v) for m, f, v in rows], DUMP_LINES)
        df.coalesce(1).write.mode("append").parquet(folder)


BATCH_1 = [
    ("2025-03", "pageviews-20250301-000000.gz", "fr Tour_Vellandre 10 0"),
    ("2025-03", "pageviews-20250301-000000.gz", "fr Tour_Vellandre 10 0"),
    ("2025-03", "pageviews-20250301-000000.gz", "fr.m Pont_Ravelet 4 0"),
    ("2025-03", "pageviews-20250301-010000.gz", "fr Accueil 50 0"),
    ("2025-03", "pageviews-20250301-010000.gz", "fr Pont_Ravelet n/a 0"),
]
BATCH_2 = [
    ("2025-03", "pageviews-20250302-000000.gz", "fr Tour_Vellandre 1 0"),
    ("2025-03", "pageviews-latest.gz", "fr Tour_Vellandre 7 0"),
]
# A file of 1 March that lands days late, after 2 March was applied.
BATCH_3 = [
    ("2025-03", "pageviews-20250301-050000.gz", "fr Tour_Vellandre 5 0"),
    ("2025-03", "pageviews-20250301-050000.gz", "en Tour_Vellandre 500 0"),
]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _expected_daily(spark, folder):
    facts = fx.to_facts(spark.read.schema(DUMP_LINES).parquet(folder))
    return _rows(facts.groupBy("project", "page", "date").agg(F.sum("views").alias("views"), F.count(F.lit(1)).alias("facts")))


def _read(spark, folder):
    return spark.read.schema(DUMP_LINES).parquet(folder)


def test_daily_table_merges_late_files_once(spark, scratch):
    src, table = os.path.join(scratch, "landing"), os.path.join(scratch, "daily")
    # The first dump's lines lie in two part files.
    _landing(spark, src, [BATCH_1[:1], BATCH_1[1:], BATCH_2])
    daily.apply_files(_read(spark, src), table)
    _landing(spark, src, [BATCH_3, BATCH_1[:2]])  # a late dump, and a part that repeats a known one
    daily.apply_files(_read(spark, src), table)
    got = _rows(daily.daily_page_views(spark, table))
    assert ("fr", "Tour_Vellandre", dt.date(2025, 3, 1), 25, 3) in got
    assert ("fr", "Tour_Vellandre", None, 7, 1) in got and len(got) == 6

    daily.apply_files(_read(spark, src), table)
    assert _rows(daily.daily_page_views(spark, table)) == got
    assert daily.applied_files(spark, table).count() == 5


def test_stop_before_publishing_leaves_the_daily_table(spark, scratch, monkeypatch):
    src, table = os.path.join(scratch, "landing"), os.path.join(scratch, "daily")
    _landing(spark, src, [BATCH_1])
    daily.apply_files(_read(spark, src), table)
    before = _rows(daily.daily_page_views(spark, table))
    _landing(spark, src, [BATCH_2, BATCH_3])

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(daily, "publish", stop)
        daily.apply_files(_read(spark, src), table)
    assert _rows(daily.daily_page_views(spark, table)) == before
    daily.apply_files(_read(spark, src), table)
    assert _rows(daily.daily_page_views(spark, table)) == _expected_daily(spark, src)


def test_ingest_takes_each_dump_once_and_whole(spark, scratch):
    """A landing table of one file that grows by a dump and repeats another in a new part."""
    tables, target = os.path.join(scratch, "tables"), os.path.join(scratch, "facts")
    src = os.path.join(tables, "dump_lines.parquet")
    _landing(spark, src, [BATCH_1[:1], BATCH_1[1:]])
    assert ingest.ingest_dumps(spark, tables, target).count() == 4
    _landing(spark, src, [BATCH_2 + BATCH_1[:2]])
    assert ingest.ingest_dumps(spark, tables, target).count() == 6
    assert _rows(ingest.quarantine_dumps(spark, tables, target)) == [
        ("2025-03", "pageviews-20250301-010000.gz", "fr Pont_Ravelet n/a 0", "bad_count")
    ]


def test_streams_take_files_with_an_old_modification_time(spark, scratch):
    src = os.path.join(scratch, "landing")
    _landing(spark, src, [BATCH_1])
    out, ckpt = os.path.join(scratch, "facts"), os.path.join(scratch, "ckpt")
    ingest.load_facts(landed_table_stream(spark, src), out, ckpt)
    known = set(os.listdir(src))
    _landing(spark, src, [BATCH_3])
    for name in set(os.listdir(src)) - known:
        if name.endswith(".parquet"):
            os.utime(os.path.join(src, name), (time.time() - 10 * 86400,) * 2)
    ingest.load_facts(landed_table_stream(spark, src), out, ckpt)
    assert ingest.read_facts(spark, out).count() == 6


def test_live_totals_follow_late_files(spark, scratch):
    src = os.path.join(scratch, "landing")
    _landing(spark, src, [BATCH_1, BATCH_2])
    work = os.path.join(scratch, "work")
    live.maintain_hour_pages(landed_table_stream(spark, src, files_per_batch=1), f"{work}/hp", f"{work}/ck_hp")
    live.maintain_page_totals(landed_table_stream(spark, src, files_per_batch=1), f"{work}/pt", f"{work}/ck_pt")
    _landing(spark, src, [BATCH_3])
    live.maintain_hour_pages(landed_table_stream(spark, src, files_per_batch=1), f"{work}/hp", f"{work}/ck_hp")
    live.maintain_page_totals(landed_table_stream(spark, src, files_per_batch=1), f"{work}/pt", f"{work}/ck_pt")

    facts = fx.to_facts(spark.read.schema(DUMP_LINES).parquet(src))
    want_hours = _rows(traffic.hourly_totals(facts))
    got_hours = _rows(live.hourly_totals_from(spark, f"{work}/hp"))
    assert got_hours == want_hours
    want_top = [tuple(r) for r in traffic.top_pages(facts).collect()]
    got_top = [tuple(r) for r in live.top_pages_from(spark, f"{work}/pt").collect()]
    assert got_top == want_top == [("Tour_Vellandre", 33), ("Pont_Ravelet", 4)]


def test_live_targets_any_arrival_order(spark, scratch):
    from viewlens.operators import panels
    from viewlens.sources.schemas import METRIC_SAMPLES

    epoch = dt.datetime(2025, 3, 20)
    rows = [
        ("up", {"cluster": "c", "job": "spark-workers", "instance": f"w{i}"}, epoch + dt.timedelta(seconds=s), v)
        for i in (1, 2)
        for s, v in [(0, 1.0), (10, 1.0), (20, 0.0), (30, 1.0)]
    ]
    late_first = sorted(rows, key=lambda r: -r[2].timestamp())
    src = os.path.join(scratch, "samples")
    for chunk in (late_first[:4], late_first[4:]):
        spark.createDataFrame(chunk, METRIC_SAMPLES).coalesce(1).write.mode("append").parquet(src)

    work = os.path.join(scratch, "work")
    stream = spark.readStream.schema(METRIC_SAMPLES).option("maxFilesPerTrigger", 1).parquet(src)
    live.maintain_live_targets(stream, f"{work}/points", f"{work}/ck")
    got = _rows(live.live_targets_from(spark, f"{work}/points"))
    want = _rows(panels.live_targets(spark.read.parquet(src)))
    assert got == want


def test_repeated_and_stopped_batches_change_nothing(spark, scratch):
    from viewlens.streaming.tables import append_batch, read_batches

    table, schema = os.path.join(scratch, "table"), "k string, v int"
    assert read_batches(spark, table, schema).count() == 0
    first = spark.createDataFrame([("a", 1), (None, None)], schema)
    append_batch(first, table, 0)
    files = {(folder, *names) for folder, _, names in os.walk(table) if names}
    append_batch(first, table, 0)
    # What a write leaves that stopped halfway: data without the mark of completion.
    first.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/batch-0000000001-0")
    assert _rows(read_batches(spark, table, schema)) == _rows(first)
    append_batch(spark.createDataFrame([("b", 2)], schema), table, 1)
    assert _rows(read_batches(spark, table, schema)) == sorted([("a", 1), ("b", 2), (None, None)], key=repr)
    assert files <= {(folder, *names) for folder, _, names in os.walk(table) if names}


def test_second_of_two_overlapping_loads_fails(spark, scratch, monkeypatch):
    src, table = os.path.join(scratch, "landing"), os.path.join(scratch, "facts")
    _landing(spark, src, [BATCH_1])
    find = ingest.new_dumps

    def find_while_another_job_loads(lines, known):
        monkeypatch.setattr(ingest, "new_dumps", find)
        fresh = find(lines, known)
        ingest.load_dumps(_read(spark, src), table)
        return fresh

    monkeypatch.setattr(ingest, "new_dumps", find_while_another_job_loads)
    with pytest.raises(FileExistsError):
        ingest.load_dumps(_read(spark, src), table)
    assert ingest.loaded_lines(spark, table).count() == len(BATCH_1)


def test_load_skips_row_groups_of_older_dumps(spark, scratch):
    src = os.path.join(scratch, "landing")
    _landing(spark, src, [BATCH_1, BATCH_2])
    dumps = _read(spark, src).where("file_name >= 'pageviews-20250302'").select("month_dir", "file_name").distinct().checkpoint()
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    plan = ingest.of_dumps(_read(spark, src), dumps)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(file_name,pageviews-20250302-000000.gz)" in plan
    assert "LessThanOrEqual(month_dir,2025-03)" in plan
