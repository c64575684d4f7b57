"""Each query equals its DuckDB formulation over the same tables."""

import os

import pytest

from clickfeed.plans import clickstream, companies, journeys, listings, orders, ratings, stock, visits
from clickfeed.sources.files import write_delimited
from compare import assert_same, data_root, sql_text

QUERIES = {
    "purchase_referrals": clickstream.purchase_referrals,
    "search_keyword": clickstream.search_keywords,
    "referrer_domain": clickstream.referrer_domains,
    "cast_event_code": clickstream.event_code_table,
    "preview": clickstream.preview,
    "hit_dedup": clickstream.hit_dedup,
    "hit_quarantine": clickstream.hit_quarantine,
    "revenue_by_domain": clickstream.revenue_by_domain,
    "revenue_by_keyword": clickstream.revenue_by_keyword,
    "revenue_by_domain_daily": clickstream.revenue_by_domain_daily,
    "top_search_keywords": clickstream.top_search_keywords,
    "purchases_by_country": clickstream.purchases_by_country,
    "keyword_conversion": clickstream.keyword_conversion,
    "daily_purchase_hits": clickstream.daily_purchase_hits,
    "bot_traffic_share": clickstream.bot_traffic_share,
    "late_hit_report": clickstream.late_hit_report,
    "visit_sessions": visits.visit_sessions,
    "first_touch_referrals": visits.first_touch_referrals,
    "conversion_funnel": visits.conversion_funnel,
    "cart_abandonment": visits.cart_abandonment,
    "repeat_buyers": visits.repeat_buyers,
    "product_conversion": visits.product_conversion,
    "co_purchase_pairs": visits.co_purchase_pairs,
    "attributed_revenue": journeys.attributed_revenue,
    "page_flow": journeys.page_flow,
    "purchase_rate_shifts": journeys.purchase_rate_shifts,
    "company_history": companies.company_history,
    "customer_retention": orders.customer_retention,
    "customer_extract": companies.customer_extract,
    "reward_tier": companies.reward_tier,
    "company_upsert": companies.company_upsert,
    "validate_contract": ratings.validate_ratings,
    "contract_reject_report": ratings.contract_reject_report,
    "rating_summary_by_company": ratings.rating_summary_by_company,
    "ratings_unmatched": ratings.ratings_unmatched,
    "rating_by_industry": ratings.rating_by_industry,
    "order_lines": orders.order_lines,
    "order_total_check": orders.order_total_check,
    "revenue_by_category": orders.revenue_by_category,
    "weekday_revenue": orders.weekday_revenue,
    "customer_order_summary": orders.customer_order_summary,
    "manufacturer_rank": orders.manufacturer_rank,
    "product_catalog": listings.product_catalog,
    "listing_price_by_brand": listings.listing_price_by_brand,
    "listing_price_changes": listings.listing_price_changes,
    "group_count": stock.group_count,
    "stock_net_quantity": stock.stock_net_quantity,
    "stock_returns_by_country": stock.stock_returns_by_country,
    "invoice_totals": stock.invoice_totals,
    "customer_rfm": stock.customer_rfm,
    "stock_description_variants": stock.stock_description_variants,
    "repeated_exports": orders.repeated_exports,
}

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_rating_feed_with_fixed_stamp(spark, scale, scratch_dir):
    data_dir = os.path.join(data_root(), scale)
    cells = ratings.ratings(spark, data_dir).select("Rating", "CustomerId")  # not in the order of the table
    write_delimited(cells, f"{scratch_dir}/csv")
    df = ratings.rating_feed(spark, f"{scratch_dir}/csv", now="2026-05-01 00:00:00")
    assert_same(df, data_dir, sql_text("rating_feed_fixed_stamp"))
