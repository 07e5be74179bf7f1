import datetime as dt
import uuid as pyuuid

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quoteflow.functions.uuid import mint_time_uuid, quote_id, uuid_node, uuid_timestamp

UTC = dt.timezone.utc


def _ts(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "u string")
    return [r.t for r in df.select(uuid_timestamp(F.col("u")).alias("t")).collect()]


def test_known_event_times(spark):
    # UUIDs made up for the test.
    got = _ts(
        spark,
        [
            "fa159380-160f-11f1-8110-020000000a00",
            "fa181a0a-160f-11f1-8211-020000000a01",
            "7b2f3ffe-f846-11f2-8312-020000000a02",
            "13814000-1dd2-11b2-8000-000000000000",
        ],
    )
    assert got == [
        dt.datetime(2026, 3, 2, 8, 15, 30, 123456),
        dt.datetime(2026, 3, 2, 8, 15, 30, 140007),
        dt.datetime(2027, 11, 5, 23, 59, 59, 999999),
        dt.datetime(1970, 1, 1),
    ]


def test_not_version_one_is_null(spark):
    got = _ts(spark, [None, "N/A", str(pyuuid.uuid4()), " fa159380-160f-11f1-8110-020000000a00", "zz", ""])
    assert got == [None] * 6


def test_case_braces_hyphens_and_prefix_do_not_matter(spark):
    u = "fa159380-160f-11f1-8110-020000000a00"
    forms = [u, u.upper(), "{" + u + "}", u.replace("-", ""), "urn:uuid:" + u, "{" + u.upper() + "}"]
    got = _ts(spark, forms)
    assert len(set(got)) == 1 and got[0] is not None
    ids = spark.createDataFrame([(f,) for f in forms], "u string").select(quote_id(F.col("u")).alias("q")).collect()
    assert {r.q for r in ids} == {u.replace("-", "")}


def test_matches_python_uuid_time(spark):
    values = [str(pyuuid.uuid1(node=n, clock_seq=n % 16000)) for n in range(1, 40)]
    got = _ts(spark, values)
    for v, t in zip(values, got):
        micros = (pyuuid.UUID(v).time - 0x01B21DD213814000) // 10
        assert t == dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)


@settings(max_examples=12, deadline=None)
@given(
    st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2200, 1, 1)),
    st.text(min_size=0, max_size=8),
    st.integers(min_value=1, max_value=5000),
)
def test_mint_round_trip(spark, ts, crawl, pos):
    df = spark.createDataFrame([(ts, crawl, 1, pos)], "ts timestamp, c string, p int, r int")
    row = df.select(mint_time_uuid(F.col("ts"), F.col("c"), F.col("p"), F.col("r")).alias("u")).select(
        "u", uuid_timestamp(F.col("u")).alias("back")
    ).first()
    parsed = pyuuid.UUID(row.u)
    assert parsed.version == 1 and parsed.variant == pyuuid.RFC_4122
    assert row.u == str(parsed)
    assert row.back == ts


def test_mint_is_stable_and_distinct(spark):
    rows = [(dt.datetime(2026, 3, 1, 12, 0, 0, 123456), "crawl-a", 1, r) for r in range(1, 30)]
    rows += [(dt.datetime(2026, 3, 1, 12, 0, 0, 123456), "crawl-b", 1, r) for r in range(1, 30)]
    df = spark.createDataFrame(rows, "ts timestamp, c string, p int, r int")
    mint = mint_time_uuid(F.col("ts"), F.col("c"), F.col("p"), F.col("r"))
    a = [r.u for r in df.select(mint.alias("u")).orderBy("u").collect()]
    b = [r.u for r in df.select(mint.alias("u")).orderBy("u").collect()]
    assert a == b and len(set(a)) == len(a)
    nodes = df.select(uuid_node(mint).alias("n")).distinct().count()
    assert nodes == 2
