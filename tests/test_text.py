from decimal import Decimal

from pyspark.sql import functions as F

from quoteflow.functions import text as tx


def _one(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r.o for r in df.select(fn(F.col("v")).alias("o")).collect()]


def test_scrub_is_lossy_and_keeps_spaces(spark):
    got = _one(spark, tx.scrub, ["$100,557.94", "$1.99T", "$79,713,046,265", "$0.00002877", "N/A", None])
    assert got == [" 100 557 94", " 1 99T", " 79 713 046 265", " 0 00002877", "N A", None]


def test_money_and_suffixes(spark):
    got = _one(spark, tx.parse_market_cap, ["$1.97T", "$817.41B", "$95.3M", "$2K", " $ 1,234.5B ", "$1.2b", "N/A", "$1.2.3B", "", None, "$.5M"])
    assert got == [
        Decimal("1970000000000.00"),
        Decimal("817410000000.00"),
        Decimal("95300000.00"),
        Decimal("2000.00"),
        Decimal("1234500000000.00"),
        None,
        None,
        None,
        None,
        None,
        Decimal("500000.00"),
    ]
    assert _one(spark, tx.parse_price, ["$0.000003460", "$87,064.21", "$ 5", "$1M", "5$"]) == [
        Decimal("0.000003460000"),
        Decimal("87064.210000000000"),
        Decimal("5.000000000000"),
        None,
        None,
    ]


def test_percent_rounds_half_up(spark):
    got = _one(spark, tx.parse_percent, ["-0.51", "2.51", "+1.23456", "1.00005", "-1.00005", "N/A", "1%", " 3 "])
    assert got == [
        Decimal("-0.5100"),
        Decimal("2.5100"),
        Decimal("1.2346"),
        Decimal("1.0001"),
        Decimal("-1.0001"),
        None,
        None,
        Decimal("3.0000"),
    ]


def test_rank_digits_only(spark):
    assert _one(spark, tx.parse_rank, ["1", " 12 ", "1.0", "-1", "N/A", "99999999999999999999999", None]) == [1, 12, None, None, None, None, None]


def test_blank_and_padded(spark):
    vals = ["", "  ", " ", " a", "a ", "a", None, "　b"]
    assert _one(spark, tx.is_blank, vals) == [True, True, True, False, False, False, False, False]
    assert _one(spark, tx.is_padded, vals) == [False, False, False, True, True, False, False, True]
    assert _one(spark, tx.trim_ws, vals) == ["", "", "", "a", "a", "a", None, "b"]
