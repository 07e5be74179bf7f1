"""Extraction from stored ranking pages: rows, fields, next links, crawl chains and snapshots."""

from __future__ import annotations

from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.functions.html import next_href, quote_rows
from quoteflow.functions.payload import json_array_elements
from quoteflow.functions.timefmt import format_in_zone
from quoteflow.functions.uuid import mint_time_uuid
from quoteflow.session import materialize
from quoteflow.sources.files import resolve
from quoteflow.schema import (
    CELL_CLASS_PREFIX,
    CELL_SELECTORS,
    MISSING,
    NEXT_LINK_CLASS,
    QUOTE_FIELDS,
    ROW_CLASS,
    ROWS_PER_CRAWL,
)

FIELDS = list(CELL_SELECTORS)  # the nine scraped fields; uuid is minted

ROW_TYPE = T.ArrayType(
    T.StructType(
        [T.StructField("row_pos", T.IntegerType()), T.StructField("cells", T.IntegerType())]
        + [T.StructField(f, T.StringType()) for f in FIELDS]
    )
)


# Pages are long, so they are parsed by plain functions: Spark hands these a hundred rows at a time, not ten thousand.
@F.udf(ROW_TYPE, useArrow=False)
def _page_rows(html: str | None) -> list[tuple]:
    return [(pos, cells, *fields.values()) for pos, cells, fields in quote_rows(html, ROW_CLASS, CELL_SELECTORS, CELL_CLASS_PREFIX)]


LINK_TYPE = T.StructType([T.StructField("href", T.StringType()), T.StructField("next_url", T.StringType())])


def resolve_link(url: str | None, href: str | None) -> str | None:
    """The absolute form of ``href`` on the page ``url``, its fragment included; NULL if it is malformed."""
    if url is None or href is None:
        return None
    try:
        return urljoin(url, href) + ("#" if href.strip().endswith("#") else "")
    except ValueError:
        return None


@F.udf(LINK_TYPE, useArrow=False)
def _page_link(url: str | None, html: str | None) -> tuple[str | None, str | None]:
    href = next_href(html, NEXT_LINK_CLASS)
    return href, resolve_link(url, href)


# Filters on the link stay above the page's parsing, instead of being copied below it.
_page_link = _page_link.asNondeterministic()


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per (crawl_id, page_no): the earliest fetch, then the smallest html."""
    first = F.min(F.struct("fetched_at", "html", "url")).alias("p")
    return pages.groupBy("crawl_id", "page_no").agg(first).select("crawl_id", "page_no", "p.url", "p.fetched_at", "p.html")


def page_rows(pages: DataFrame) -> DataFrame:
    """Ranking rows of each page in document order: ``row_pos``, ``cells`` and the nine fields as
    scraped (NULL where the cell selector matched nothing)."""
    return pages.select("crawl_id", "page_no", "fetched_at", F.explode(_page_rows(F.col("html"))).alias("r")).select(
        "crawl_id", "page_no", "fetched_at", "r.*"
    )


def html_rows(rows: DataFrame) -> DataFrame:
    return rows.select("crawl_id", "page_no", "row_pos", "cells")


def default_missing(rows: DataFrame) -> DataFrame:
    """Use ``N/A`` for a field whose selector matched nothing."""
    return rows.fillna(MISSING, subset=FIELDS)


def first_n_per_crawl(rows: DataFrame, n: int = ROWS_PER_CRAWL) -> DataFrame:
    """The first ``n`` rows of each crawl, counted across pages in (page_no, row_pos) order.

    Spark plans the ``<= n`` filter on ``row_number`` as a window group limit, so each task keeps
    at most ``n`` rows per crawl before the shuffle.
    """
    w = Window.partitionBy("crawl_id").orderBy("page_no", "row_pos")
    return rows.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= n).drop("_k")


def next_page_links(pages: DataFrame) -> DataFrame:
    """Each page's next-page link and its resolution against the page URL (RFC 3986)."""
    return (
        pages.select("crawl_id", "page_no", "url", _page_link(F.col("url"), F.col("html")).alias("l"))
        .where(F.col("l.href").isNotNull())
        .select("crawl_id", "page_no", "url", "l.href", "l.next_url")
    )


def drop_fragment(url):
    return F.regexp_replace(url, r"#.*$", "")


def distinct_page_urls(stored: DataFrame) -> DataFrame:
    """Distinct requested URLs per crawl (fragment dropped), with how often each was asked for or stored.

    ``stored`` has every stored copy of a page.  A page stored under several URLs counts for each; its link, that of
    its first copy, counts once.  Malformed links name no page."""
    first = F.min(F.struct("fetched_at", "html", "url")).alias("p")
    urls = F.collect_set(drop_fragment(F.col("url"))).alias("urls")
    pages = stored.groupBy("crawl_id", "page_no").agg(first, urls)
    asked = pages.select("crawl_id", "urls", _page_link(F.col("p.url"), F.col("p.html")).alias("l"))
    every = F.array_compact(F.concat("urls", F.array(drop_fragment(F.col("l.next_url")))))
    return asked.select("crawl_id", F.explode(every).alias("page_url")).groupBy("crawl_id", "page_url").agg(F.count("*").alias("requests"))


def crawl_chain(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Follow next links from each crawl's page 1: pages reached, last page, and why it ended
    (``last``: no link; ``missing``: link to a page not stored; ``loop``: back to a visited page).

    Every round doubles the length of the jumps that all pages know, and with it the part of the chain that has been
    reached, so a chain of a thousand pages takes about ten rounds.
    """
    by_url = pages.groupBy("crawl_id", F.col("url").alias("target")).agg(F.min("page_no").alias("to"))
    targets = links.select("crawl_id", "page_no", drop_fragment(F.col("next_url")).alias("target"))
    nodes = pages.select("crawl_id", "page_no").join(targets, ["crawl_id", "page_no"], "left").join(by_url, ["crawl_id", "target"], "left")
    nodes = materialize(nodes)
    jumps = nodes.where("to IS NOT NULL").select("crawl_id", F.col("page_no").alias("at"), "to")
    reached = pages.where("page_no = 1").select("crawl_id", F.lit(1).alias("at"), F.lit(0).alias("steps"))
    length, known, count = 1, 0, reached.count()
    while count > known:
        further = reached.join(jumps, ["crawl_id", "at"]).select("crawl_id", F.col("to").alias("at"), F.col("steps") + length)
        # A page that a loop leads back to keeps the place where it was first met.
        reached = materialize(reached.union(further).groupBy("crawl_id", "at").agg(F.min("steps").alias("steps")))
        known, count = count, reached.count()
        onward = jumps.select("crawl_id", F.col("at").alias("start"), F.col("to").alias("at"))
        jumps = materialize(onward.join(jumps, ["crawl_id", "at"]).select("crawl_id", F.col("start").alias("at"), "to"))
        length *= 2
    last = reached.groupBy("crawl_id").agg(F.count("*").cast("int").alias("pages_reached"), F.max_by("at", "steps").alias("page_no"))
    end = F.when(F.col("target").isNull(), "last").when(F.col("to").isNull(), "missing").otherwise("loop")
    return last.join(nodes, ["crawl_id", "page_no"]).select("crawl_id", "pages_reached", F.col("page_no").alias("last_page_no"), end.alias("end"))


# DuckDB statement over `quote_pages`: each page's snapshot name from its first fetch, in UTC.
SNAPSHOT_LABEL_SQL = """
SELECT crawl_id, page_no, strftime(min(fetched_at) AT TIME ZONE 'UTC', '%Y%m%d_%H%M%S') AS label
FROM quote_pages
GROUP BY crawl_id, page_no
"""


def snapshot_labels(pages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Name of each page's snapshot: fetch time in ``zone`` as ``yyyyMMdd_HHmmss``."""
    return pages.select("crawl_id", "page_no", format_in_zone(F.col("fetched_at"), "yyyyMMdd_HHmmss", zone).alias("label"))


def with_minted_uuid(kept: DataFrame) -> DataFrame:
    """Stamp each kept row with a version-1 UUID of its page's fetch time, stable across reruns."""
    return kept.withColumn("uuid", mint_time_uuid(F.col("fetched_at"), F.col("crawl_id"), F.col("page_no"), F.col("row_pos")))


def snapshot_documents(kept: DataFrame, zone: str = "UTC") -> DataFrame:
    """One JSON-array document per page that kept rows, elements in row order, with its label."""
    quote = F.struct(*[F.col(f"`{f}`").alias(f) for f in QUOTE_FIELDS])
    labelled = kept.withColumn("label", format_in_zone(F.col("fetched_at"), "yyyyMMdd_HHmmss", zone))
    docs = labelled.groupBy("label", "crawl_id", "page_no").agg(
        F.array_sort(F.collect_list(F.struct("row_pos", quote.alias("q")))).alias("rows")
    )
    return docs.select("label", "crawl_id", "page_no", F.to_json(F.transform("rows", lambda r: r.q)).alias("value"))


def _write_documents(batches, folder: str):
    """Executor side: write each document to ``<folder>/<label>/crawl-<crawl_id>.<page_no>.json``.

    A file lands atomically: it is written under a hidden temporary name in the same folder and
    then moved into place, so a reader never sees half a file.  Names are a function of the page,
    so a retried task rewrites the same files.
    """
    import uuid as _uuid
    from urllib.parse import quote

    fs, base = resolve(folder)
    for pdf in batches:
        paths, sizes = [], []
        for label, crawl_id, page_no, value in zip(pdf["label"], pdf["crawl_id"], pdf["page_no"], pdf["value"]):
            d = f"{base.rstrip('/')}/{label}"
            # Spark's readers pass over names that start with an underscore or a dot.
            name = f"crawl-{quote(crawl_id, safe='')}.{int(page_no)}.json"
            fs.create_dir(d, recursive=True)
            data = value.encode("utf-8")
            tmp = f"{d}/.{name}.{_uuid.uuid4().hex}.tmp"
            with fs.open_output_stream(tmp) as out:
                out.write(data)
            fs.move(tmp, f"{d}/{name}")
            paths.append(f"{d}/{name}")
            sizes.append(len(data))
        yield pd.DataFrame({"path": paths, "size_bytes": sizes})


def write_snapshots(docs: DataFrame, folder: str) -> DataFrame:
    """Write each snapshot document as its own file, one array per file, grouped in one folder per
    label, and return the written paths (the write runs when the result is evaluated).

    File names carry the crawl and page (``crawl-<crawl_id>.<page_no>.json``, the crawl id URL-encoded),
    so two pages that share a label never share a file.
    """
    return docs.select("label", "crawl_id", "page_no", "value").mapInPandas(
        lambda it: _write_documents(it, folder), "path string, size_bytes bigint"
    )


def read_snapshots(spark, folder: str) -> DataFrame:
    """Read written snapshot files back: one row per file with its element count."""
    from quoteflow.sources.landing import read_landing

    files = read_landing(spark, folder, candidates_only=True)
    name = F.regexp_extract("path", r"([^/]*)/crawl-([^/]*)\.([0-9]+)\.json$", 2)
    return files.select(
        F.url_decode(name).alias("crawl_id"),
        F.regexp_extract("path", r"\.([0-9]+)\.json$", 1).cast("int").alias("page_no"),
        F.regexp_extract("path", r"([^/]*)/[^/]*$", 1).alias("label"),
        F.size(json_array_elements(F.col("content"))).cast("int").alias("quotes"),
    )


def crawl_extract_report(pages: DataFrame, rows: DataFrame, n: int = ROWS_PER_CRAWL) -> DataFrame:
    """Per crawl: pages, pages without rows, rows found, rows kept and N/A fields among kept rows.

    The extracted rows feed two aggregations, so they are written once (page parsing runs once).
    """
    rows = materialize(rows)
    per_page = rows.groupBy("crawl_id", "page_no").agg(F.count(F.lit(1)).alias("_rows"))
    page_stats = (
        pages.select("crawl_id", "page_no")
        .join(per_page, ["crawl_id", "page_no"], "left")
        .groupBy("crawl_id")
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.count(F.when(F.col("_rows").isNull(), 1)).alias("empty_pages"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        )
    )
    kept = default_missing(first_n_per_crawl(rows, n))
    missing = sum((F.when(F.col(f"`{f}`") == F.lit(MISSING), 1).otherwise(0) for f in FIELDS), F.lit(0))
    kept_stats = kept.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("kept"), F.sum(missing).cast("bigint").alias("missing"))
    return page_stats.join(kept_stats, "crawl_id", "left").select(
        "crawl_id",
        "pages",
        "empty_pages",
        "rows",
        F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"),
        F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"),
    )
