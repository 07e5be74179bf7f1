"""Jobs parse each input row once."""

import pytest

from quoteflow.plans import jobs


@pytest.mark.parametrize(
    "job",
    [
        jobs.snapshot_relay,
        jobs.snapshot_scan,
        jobs.bad_input_isolation,
        jobs.consume_once,
        jobs.next_page_links,
        jobs.distinct_page_urls,
        jobs.parse_rejects,
    ],
)
def test_one_python_step(spark, odd, job):
    plan = job(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("EvalPython") == 1, plan


def optimized(rows):
    return rows._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", [jobs.dedupe_resent, jobs.latest_quote_per_symbol, jobs.approx_price_quantiles, jobs.stream_dedupe_watermark])
def test_messages_are_parsed_once(spark, odd, job):
    plan = optimized(job(spark, odd))
    assert plan.count("from_json(") == 1, plan


def test_both_rankings_read_the_same_short_table(spark, odd):
    assert "from_json(" not in optimized(jobs.top_movers_daily(spark, odd))


def test_rejected_history_rows_are_read_from_the_merged_ones(spark, odd):
    assert "from_json(" not in optimized(jobs.history_merge_rejects(spark, odd))
