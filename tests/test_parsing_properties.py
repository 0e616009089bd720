"""Random dump lines and file names: the Spark parse agrees with a direct Python reading
of the rules."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from viewlens.functions.parsing import file_date, file_hour
from viewlens.operators import facts as fx

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def expected_fact(value: str):
    parts = value.split(" ")
    if len(parts) < 3 or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", parts[2]):
        return None
    views = int(parts[2].split(".")[0])
    if not LONG_MIN <= views <= LONG_MAX:
        return None
    return parts[0], parts[1], views


def expected_time(name: str):
    m = re.search(r"pageviews-([0-9]{8})-(?:([0-9]{2})0000)?", name)
    if not m:
        return None, None
    try:
        date = dt.datetime.strptime(m.group(1), "%Y%m%d").date()
    except ValueError:
        return None, None
    return date, int(m.group(2)) if m.group(2) else None


token = st.one_of(
    st.text(alphabet="0123456789", min_size=1, max_size=22),
    st.from_regex(r"-?[0-9]{1,20}(\.[0-9]{1,3})?", fullmatch=True),
    st.text(alphabet="0123456789-.+e an/é\t", max_size=6),
)
line = st.one_of(
    st.builds(lambda p, t, c, rest: " ".join([p, t, c] + rest), st.sampled_from(["fr", "fr.m", "en", ""]),
              st.text(alphabet="ab_:é'\",%", max_size=8), token, st.lists(st.sampled_from(["0", "", "12"]), max_size=2)),
    st.text(alphabet="fr .m0123456789-a", max_size=20),
)
name = st.one_of(
    st.builds(lambda y, m, d, h, tail: f"pageviews-{y:04d}{m:02d}{d:02d}-{tail.format(h=h)}",
              st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32), st.integers(0, 99),
              st.sampled_from(["{h:02d}0000.gz", "{h:02d}00.gz", "x.gz", "{h:02d}0000.gz.part"])),
    st.text(alphabet="pageviews-0123456789.gzx", max_size=30),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=200))
def test_line_parse_matches_rules(spark, values):
    df = spark.createDataFrame([("m", "f.gz", None, v) for v in values], "month_dir string, file_name string, landed_at timestamp, value string")
    got = sorted(((r.project, r.page, r.views) for r in fx.to_facts(df).collect()), key=repr)
    want = sorted((e for e in map(expected_fact, values) if e is not None), key=repr)
    assert got == want
    assert fx.malformed_lines(df).count() == sum(expected_fact(v) is None for v in values)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(name, min_size=1, max_size=200))
def test_file_time_matches_rules(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "f string")
    got = {r.f: (r.d, r.h) for r in df.select("f", file_date(F.col("f")).alias("d"), file_hour(F.col("f")).alias("h")).collect()}
    assert got == {n: expected_time(n) for n in names}
