"""quoteflow: ingest and analyse market-quote snapshots with Spark.

The package turns stored ranking pages, landing folders of JSON snapshot files and a quote topic
into clean, typed quote tables, and answers time-series questions about them.  Every job is a plain
DataFrame transformation that runs the same way in batch and, where it makes sense, in Structured
Streaming.

Sub-packages:

* ``functions``  column expressions: UUID time, scrubbing, typed parsing, JSON payloads, HTML helper
* ``sources``    readers for the topic, landing folders, stored pages and the history table
* ``operators``  DataFrame -> DataFrame building blocks (dedupe, snapshots, history, analytics, ...)
* ``plans``      end-to-end jobs over a folder of tables, one function per named job
* ``streaming``  long-running Structured Streaming jobs (lake ingest, relay, history sink, ...)
"""

__all__ = ["schema"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python helpers that run on executors (Pandas UDFs) are shipped with the task by value, so the
# executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
