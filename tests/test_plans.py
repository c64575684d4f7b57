"""Physical-plan properties the jobs are designed for: narrow scans, few shuffles,
one scan of the hit log for visit reports, and Python only in the two steps that
need it."""

import os
import re

import pytest

from clickfeed import session
from clickfeed.plans import clickstream, orders, ratings, stock, visits
from clickfeed.streaming import hits
from compare import data_root


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(df) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", df._jdf.queryExecution().simpleString())


def test_purchase_extraction_is_one_narrow_stage(spark, small):
    df = clickstream.purchase_referrals(spark, small)
    assert "Exchange" not in plan(df)
    assert read_schemas(df) == ["event_list:string,product_list:string,referrer:string"]


def test_revenue_by_domain_shuffles_twice_and_reads_four_columns(spark, small):
    df = clickstream.revenue_by_domain(spark, small)
    assert plan(df).count("Exchange") <= 2
    [schema] = read_schemas(df)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == \
        ["event_list", "hit_id", "product_list", "referrer"]


def shuffles_only_repeated_hits(hits) -> bool:
    """Whether the first part of a union, the hits that come once, is not shuffled."""
    parts = re.search(r"Union\n(\s*:-.*?\n)(\s*\+-.*)", plan(hits), re.S)
    return bool(parts) and "hashpartitioning" not in parts[1] and "hashpartitioning" in parts[2]


def test_quarantine_shuffles_only_repeated_hits(spark, small, monkeypatch):
    written, write = [], clickstream.write_quarantine
    monkeypatch.setattr(clickstream, "write_quarantine", lambda hits, out: written.append(hits) or write(hits, out))
    clickstream.hit_quarantine(spark, small)
    assert shuffles_only_repeated_hits(written[0])


def test_quarantine_opens_both_tables_at_once(spark, small, monkeypatch, scratch_dir):
    """Spark sorts when a task has as many files open as it may; the session keeps its own setting."""
    setting, tag, seen = "spark.sql.maxConcurrentOutputFileWriters", clickstream.tag_quarantine, []
    before = spark.conf.get(setting)
    monkeypatch.setattr(clickstream, "tag_quarantine", lambda hits: seen.append(spark.conf.get(setting)) or tag(hits))
    hits = clickstream.hit_table(spark, small)
    tables = clickstream.write_quarantine(hits, f"{scratch_dir}/out")
    assert int(seen[0]) > 2 and spark.conf.get(setting) == before
    assert sum(spark.read.parquet(t).count() for t in tables) == hits.count()


def test_dedup_shuffles_only_repeated_hits(spark, small):
    assert shuffles_only_repeated_hits(clickstream.hit_dedup(spark, small))


@pytest.mark.parametrize("job", [visits.visit_sessions, visits.first_touch_referrals,
                                 visits.conversion_funnel, visits.repeat_buyers])
def test_visit_reports_scan_hits_once(spark, small, job):
    assert plan(job(spark, small)).count("FileScan parquet") == 1


@pytest.mark.parametrize("job", [visits.cart_abandonment, visits.visit_sessions, visits.repeat_buyers,
                                 visits.conversion_funnel, hits.visit_sessions_stream])
def test_visits_take_more_tasks_for_more_hits(spark, small, monkeypatch, job):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    shares = re.findall(r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plan(job(spark, small)))
    # Copies, buckets and visitors are each dealt by the number of hits, not by a fixed setting.
    assert len(shares) >= 2 and all(int(n) > 8 for n in shares)


@pytest.mark.parametrize("job", [
    clickstream.revenue_by_keyword, clickstream.daily_purchase_hits, clickstream.hit_dedup,
    visits.visit_sessions, visits.product_conversion, visits.co_purchase_pairs,
    ratings.rating_summary_by_company, orders.order_lines, orders.customer_order_summary,
    stock.invoice_totals,
])
def test_no_python_in_plan(spark, small, job):
    text = plan(job(spark, small))
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas", text)


def test_rating_reports_aggregate_before_joining(spark, small):
    text = plan(ratings.rating_summary_by_company(spark, small))
    join = text.find("Join")
    assert join != -1 and text.find("HashAggregate", join) != -1
