"""Comparison of a Spark DataFrame with the rows of a DuckDB query."""

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = (
    "dump_lines",
    "dump_files",
    "watch_titles",
    "run_ledger",
    "metric_samples",
    "health_snapshots",
    "snapshot_containers",
    "snapshot_targets",
    "snapshot_workers",
)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def close(row, other) -> bool:
    """Equal but for the last digits of floating-point numbers."""
    return all(
        math.isclose(a, b, rel_tol=1e-7) if isinstance(a, float) and isinstance(b, float) else a == b for a, b in zip(row, other)
    )


def assert_same(spark_df, folder: str, sql: str, ordered: bool = False):
    cols, expected = duckdb_rows(folder, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(norm(x) for x in r) for r in spark_df.collect()]
    want = [tuple(norm(x) for x in r) for r in expected]
    if ordered:
        assert got == want
    else:
        missing = Counter(want) - Counter(got)
        extra = Counter(got) - Counter(want)
        for row in list(extra):  # sums of floating-point numbers depend on their order
            near = next((w for w in missing if missing[w] == extra[row] and close(row, w)), None)
            if near is not None:
                del missing[near], extra[row]
        assert not missing and not extra, (
            f"{len(got)} rows vs {len(want)} expected; "
            f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}"
        )
    return len(got)
