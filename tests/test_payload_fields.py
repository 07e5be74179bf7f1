"""Quote fields of message values, compared with Python's JSON decoder."""

import json

import pytest

from quoteflow.functions.payload import parse_payload
from quoteflow.schema import QUOTE_FIELDS

#: Made-up message values.
VALUES = [
    '{"Price": 0.00001, "Rank": 1}',
    '{"Price": 12345678901234567890.12, "Change (24h)": -0.50}',
    '{"Price": 1.50,"Rank":1e5, "uuid":-0, "Volume":1E-7}',
    '{"Name": "5, 7: 1.50", "Symbol": "a\\"b 1.0 \\\\", "Price": 2.10}',
    '{"Price": "$1.50", "price": 3, "Extra": [1.0, {"Price": 4}]}',
    '{"Rank": null, "Name": "\\u00e9 1", "Price": 7}',
    ' \n{"Rank":\t1 } \r\n',
    "{}",
    '{"Rank": "1"} x',
    '{"Rank": "1"}{"Rank": "2"}',
    '{"Rank": "1"}, {"Rank": "2"}',
    '{"Rank": "1"}, "a": {"Rank": "2"}',
    '{"Rank": "1"}]',
    '{"Rank": "1"}}',
    '{"Rank": "1"}, 5',
    '[{"Rank": "1"}]',
    "{'Rank': '1'}",
    '{"Price": NaN}',
    '{"Price": -Infinity}',
    '{"Price": 01}',
    '{"Price": 1.}',
    '{"Price": .5}',
    '{"Price": +5}',
    '{"Price": 1.2.3}',
    '{"Rank": "1"',
    '{"Rank": "1",}',
    '﻿{"Rank": "1"}',
    '"text"',
    "12.50",
    "null",
    "",
    "  ",
    None,
    json.dumps({"Name": "\\\"é1 " * 50_000, "Price": "2"}),
    "{" + ",".join(f'"k{i}":{i}.50' for i in range(20_000)) + ',"Price":9.90}',
]


def refuse(name):
    raise ValueError(name)


def expected(text):
    try:
        value = json.loads(text, parse_int=str, parse_float=str, parse_constant=refuse)
    except (ValueError, TypeError):
        value = None
    return [value.get(f) for f in QUOTE_FIELDS] if isinstance(value, dict) else [None] * len(QUOTE_FIELDS)


@pytest.fixture(scope="module")
def parsed(spark):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(VALUES)], "i int, v string")
    return {r["i"]: r["q"] for r in rows.select("i", parse_payload(rows.v).alias("q")).collect()}


@pytest.mark.parametrize("i", range(len(VALUES)))
def test_fields_as_written(parsed, i):
    got = parsed[i]
    assert (list(got) if got is not None else [None] * len(QUOTE_FIELDS)) == expected(VALUES[i])


def test_number_prices_stay_exact(spark):
    from datetime import datetime

    from quoteflow.operators.messages import typed_quotes

    texts = ['{"Symbol":"A","Price":0.00001}', '{"Symbol":"B","Price":12345678901234567890.12}', '{"Symbol":"C","Price":1.5} {}']
    rows = [(None, t.encode(), "t", 0, i, datetime(2026, 3, 2), 0) for i, t in enumerate(texts)]
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    got = {r["offset"]: (r["symbol"], r["price"] and f"{r['price']:f}") for r in typed_quotes(spark.createDataFrame(rows, schema)).collect()}
    assert got == {0: ("A", "0.000010000000"), 1: ("B", "12345678901234567890.120000000000"), 2: (None, None)}
