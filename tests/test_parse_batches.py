"""Long texts reach the Python parsers a hundred at a time, so a worker's memory doesn't grow with the table."""

from pyspark.util import PythonEvalType

from quoteflow.functions.payload import json_array_elements
from quoteflow.operators import pages as pg


def test_ranking_rows():
    assert pg._page_rows.evalType == PythonEvalType.SQL_BATCHED_UDF


def test_next_links():
    assert pg._page_link.evalType == PythonEvalType.SQL_BATCHED_UDF


def test_snapshot_files():
    assert json_array_elements.evalType == PythonEvalType.SQL_BATCHED_UDF
