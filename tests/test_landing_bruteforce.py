"""Landing-folder jobs against a plain Python reading of the stored listing (odd rows included)."""

import json

import pyarrow.parquet as pq
import pytest

from quoteflow.plans import jobs
from quoteflow.sources.tables import table_path


def _strict_array(text):
    try:
        v = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    if text[:1] == "﻿" or not isinstance(v, list):
        return None
    return v


@pytest.fixture(scope="module")
def files(odd):
    return pq.read_table(table_path(odd, "snapshot_files"), columns=["path", "content"]).to_pylist()


def _candidate(path):
    name = path.rsplit("/", 1)[-1]
    return name.endswith(".json") and name != "output.json"


def test_relay_rejects_and_counts(spark, odd, files):
    relay = {(r.path, r.position): r for r in jobs.snapshot_relay(spark, odd).collect()}
    rejects = sorted((r.path, r.position if r.position is not None else -1, r.reason) for r in jobs.bad_input_isolation(spark, odd).collect())
    counts = {r.path: (r.delivered, r.refused, r.file_ok) for r in jobs.delivery_counts(spark, odd).collect()}
    outcome = {r.path: (r.outcome, r.messages) for r in jobs.consume_once(spark, odd).collect()}
    want_rejects, want_relay = [], {}
    for f in files:
        p = f["path"]
        if not _candidate(p):
            assert outcome[p] == ("skipped", 0) and p not in counts
            continue
        arr = _strict_array(f["content"])
        if arr is None:
            want_rejects.append((p, -1, "not_array"))
            assert counts[p] == (0, 0, False) and outcome[p] == ("rejected", 0)
            continue
        sent = 0
        for i, e in enumerate(arr, start=1):
            if not isinstance(e, dict):
                want_rejects.append((p, i, "not_object"))
            elif e.get("Rank") is None:
                want_rejects.append((p, i, "no_rank"))
            else:
                sent += 1
                want_relay[(p, i)] = e
        assert counts[p] == (sent, len(arr) - sent, True) and outcome[p] == ("relayed", sent)
    assert rejects == sorted(want_rejects)
    assert set(relay) == set(want_relay)
    for k, e in want_relay.items():
        r = relay[k]
        assert json.loads(r.value.decode("utf-8")) == e
        rank = e["Rank"]
        assert r.key.decode("utf-8") == (rank if isinstance(rank, str) else json.dumps(rank))


def test_file_name_filter(spark, odd, files):
    got = {r.path: r.candidate for r in jobs.file_name_filter(spark, odd).collect()}
    assert got == {f["path"]: _candidate(f["path"]) for f in files}
