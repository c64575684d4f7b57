"""Reports over empty tables (same schemas, no rows) run and return no rows, except
those that always list fixed rows."""

import os

import pyarrow.parquet as pq
import pytest

from clickfeed.plans import (
    clickstream, companies, journeys, listings, models, orders, ratings, searches, stock, visits,
)
from clickfeed.streaming import feeds, hits
from compare import data_root

TABLES = ["hit_log", "company_records", "rating_rows", "order_exports", "product_listings",
          "stock_lines", "browse_hits", "survey_ratings"]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for t in TABLES:
        source = pq.read_table(os.path.join(data_root(), "sf0.001", f"{t}.parquet"))
        pq.write_table(source.slice(0, 0), folder / f"{t}.parquet")
    return str(folder)


JOBS = [
    clickstream.purchase_referrals, clickstream.revenue_by_domain, clickstream.top_search_keywords,
    clickstream.purchases_by_country, clickstream.daily_purchase_hits,
    clickstream.bot_traffic_share, clickstream.hit_quarantine, clickstream.late_hit_report,
    clickstream.heavy_keywords_approx, clickstream.keyword_conversion,
    visits.visit_sessions, visits.first_touch_referrals, visits.cart_abandonment,
    visits.co_purchase_pairs, visits.referrer_search_terms_strict,
    companies.reward_tier, companies.company_upsert, companies.company_duplicate_groups,
    ratings.rating_summary_by_company, ratings.ratings_unmatched, ratings.contract_reject_report,
    orders.sales_feed, orders.order_lines, orders.frequent_product_sets, orders.order_upsert,
    listings.listing_upsert, listings.product_catalog, stock.invoice_totals, stock.customer_rfm,
    journeys.attributed_revenue, journeys.page_flow, journeys.purchase_rate_shifts,
    journeys.referrer_removal_effect, searches.unmet_searches, companies.company_history,
    orders.customer_retention,
    hits.purchase_referrals_stream, hits.hit_dedup_stream, hits.hit_counts_windowed_stream,
    hits.visit_sessions_stream, feeds.customer_feed_stream, feeds.rating_feed_stream,
    feeds.sales_feed_stream,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_empty_tables_give_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_funnel_lists_every_step_on_empty_tables(spark, empty_dir):
    rows = visits.conversion_funnel(spark, empty_dir).collect()
    assert [(r.step, r.visits) for r in rows] == [("view", 0), ("cart", 0), ("checkout", 0),
                                                  ("purchase", 0)]


@pytest.mark.parametrize("job", [orders.customer_spend_clusters, models.rating_prediction,
                                 models.purchase_propensity], ids=lambda j: j.__name__)
def test_models_refuse_empty_tables(spark, empty_dir, job):
    with pytest.raises(ValueError):
        job(spark, empty_dir)
