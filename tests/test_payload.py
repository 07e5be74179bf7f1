from quoteflow.functions.payload import json_kind, split_json_array


def test_split_accepts_exactly_one_array():
    assert split_json_array("[]") == []
    assert split_json_array(" \n[ ]\t") == []
    got = split_json_array('[{"Rank": 1, "x": null}, 3, {"Rank": null}, {"a": "b"}, {"Rank": "7"}]')
    assert [(e["obj"], e["rank"]) for e in got] == [(True, "1"), (False, None), (True, None), (True, None), (True, "7")]
    assert got[0]["raw"] == '{"Rank": 1, "x": null}'


def test_split_rejects_everything_else():
    for bad in ["[][]", "﻿[]", "[{\"Rank\": \"1\"}", '{"Rank": "1"}', "[1,]", "[NaN]", "", "null", "[1] x", None]:
        assert split_json_array(bad) is None, bad


def test_number_text_kept_as_written():
    got = split_json_array('[{"Rank": 1.50}]')
    assert got[0]["rank"] == "1.50"


def test_json_kind():
    assert json_kind('{"a": 1}') == "object"
    assert json_kind('[{"a": 1}]') == "array"
    assert json_kind('"x"') == "scalar"
    assert json_kind('{"a": 1') == "bad"
    assert json_kind('{"a": 1} {}') == "bad"
    assert json_kind("") == "bad"
    assert json_kind(None) is None
