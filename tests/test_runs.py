"""Audited runs: write-once folders, CSV output, the ledger and the empty-result warning."""

import csv
import glob
import os
from datetime import datetime, timezone

import pytest

from tests.fixtures import write_dumps
from viewlens.sources.dumps import scan_dumps

CLOCK = datetime(2024, 2, 1, 12, 30, 45, 123456, tzinfo=timezone.utc)


def _csv_rows(folder):
    (path,) = glob.glob(os.path.join(folder, "part-*.csv"))
    with open(path, encoding="utf-8", newline="") as f:
        return list(csv.reader(f))


@pytest.fixture()
def landed(spark, scratch):
    return scan_dumps(spark, write_dumps(os.path.join(scratch, "raw")), "2024-01")


def test_flag_empty_runs_keeps_every_record(spark):
    from viewlens.operators.ledger import flag_empty_runs
    from viewlens.sources.schemas import RUN_LEDGER

    t = datetime(2025, 4, 1, 10, 0, 0)
    rows = [
        ("top100_20250401T100000Z", t, "top100", "2025-03", 2, 900.1, -1, 100),
        ("top100_20250401T100000Z", t, "top100", "2025-03", 2, 900.1, -1, 100),
        ("monument_X_20250401T100000Z", t, "monument_X", "2025-03", 4, 12.0, 10, 0),
    ]
    got = flag_empty_runs(spark.createDataFrame(rows, RUN_LEDGER)).collect()
    assert [r.empty_result for r in got] == [False, False, True]


def test_runs_of_no_duration_have_no_speedup(spark):
    from viewlens.operators import ledger
    from viewlens.sources.schemas import RUN_LEDGER

    rows = [(f"circadian_{p}", CLOCK, "circadian", "2024-01", p, d, -1, 24) for p, d in ((2, 8.0), (4, 0.0))]
    found = ledger.speedup_by_parallelism(spark.createDataFrame(rows, RUN_LEDGER)).orderBy("parallelism").collect()
    assert [r.speedup for r in found] == [1.0, None]
