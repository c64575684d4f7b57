"""File round trips, message contracts and the delivery audit."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickfeed.operators.messages import audit_totals, delivery_audit, schema_violations
from clickfeed.operators.shaping import flatten_names
from clickfeed.plans.companies import CUSTOMER_SCHEMA, customer_messages
from clickfeed.schemas import CUSTOMER_CONTRACT, HIT_COLUMNS, HIT_SCHEMA
from clickfeed.session import path_exists
from clickfeed.sources.files import (
    read_json_records, replace_json_records, scan_csv_inferred, scan_json_records, scan_tsv,
    write_delimited, write_json_records,
)

# Made-up cell values with tabs, quotes, commas, Unicode, padding, empties and nulls.
ODD_CELLS = ["plain", "tab\there", 'say "hi"', "a,b", "  padded", "ünïcödé ✓", "", None]


def _blank_as_null(row):
    return tuple(None if v == "" else v for v in row)


def test_rows_of_nulls_survive_delimited_files(spark, scratch_dir):
    rows = [(None,) * 12, ("", *[None] * 11), ("a", *[None] * 11), (None,) * 12, (None, " ", *[None] * 10)]
    write_delimited(spark.createDataFrame(rows, HIT_SCHEMA), f"{scratch_dir}/hits", sep="\t")
    back = [tuple(r) for r in scan_tsv(spark, f"{scratch_dir}/hits").collect()]
    assert sorted(back, key=str) == sorted([*[(None,) * 12] * 3, rows[2], rows[4]], key=str)


def test_flat_names_of_dotted_and_colliding_columns(spark):
    row = [(1, "x", 2.5)]
    flat = flatten_names(spark.createDataFrame(row, "`products._id` int, `geoip.city_name` string, `products.price` double"))
    assert flat.columns == ["products_id", "geoip_city_name", "products_price"] and [tuple(r) for r in flat.collect()] == row
    with pytest.raises(ValueError, match="products_id"):
        flatten_names(spark.createDataFrame([(1, 2)], "`products._id` int, `products.id` int"))


def test_tsv_round_trip(spark, scratch_dir):
    rows = [tuple(ODD_CELLS[(i + j) % len(ODD_CELLS)] for j in range(12)) for i in range(16)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in HIT_COLUMNS))
    write_delimited(df, f"{scratch_dir}/hits", sep="\t")
    back = scan_tsv(spark, f"{scratch_dir}/hits")
    assert back.columns == HIT_COLUMNS
    assert Counter(tuple(r) for r in back.collect()) == Counter(map(_blank_as_null, rows))


def test_csv_inferred_round_trip(spark, scratch_dir):
    rows = list(zip(ODD_CELLS, ["4", " 4 ", "4.5", "five", "", None, "7", "n/a"]))
    df = spark.createDataFrame(rows, "CustomerId string, Rating string")
    write_delimited(df, f"{scratch_dir}/ratings")
    back = scan_csv_inferred(spark, f"{scratch_dir}/ratings")
    assert back.dtypes == [("CustomerId", "string"), ("Rating", "string")]
    assert Counter(tuple(r) for r in back.collect()) == Counter(map(_blank_as_null, rows))


def test_json_records_keep_nulls(spark, scratch_dir):
    rows = [("x", None, "i", 'q"uote', None, "ü")]
    df = spark.createDataFrame(rows, CUSTOMER_SCHEMA)
    out = f"{scratch_dir}/customers"
    write_json_records(df, out)
    text = spark.read.text(out).first()[0]
    assert '"id":null' in text and '"locality":null' in text
    assert [tuple(r) for r in scan_json_records(spark, out, schema=CUSTOMER_SCHEMA).collect()] == rows


def test_replacing_json_records_keeps_old_files(spark, scratch_dir):
    out = f"{scratch_dir}/extract"
    first = replace_json_records(spark.createDataFrame([("a",)], "id string"), out)
    second = replace_json_records(spark.createDataFrame([("b",), ("c",)], "id string"), out)
    assert first != second
    assert sorted(r.id for r in read_json_records(spark, out, schema="id string").collect()) == ["b", "c"]
    assert [r.id for r in spark.read.schema("id string").json(first).collect()] == ["a"]


def test_customer_messages_satisfy_contract(spark):
    lines = spark.createDataFrame(
        [(i, f"c{i}", None if i % 2 else "it", f'N "{i}"', None, "r", i * 10) for i in range(20)],
        "src_line long, country string, industry string, name string, locality string, "
        "region string, id_num long").withColumn("id", F.col("id_num").cast("string")).drop("id_num")
    msgs = customer_messages(lines, check_payloads=True)
    assert msgs.where(F.size("violations") > 0).count() == 0
    assert schema_violations(msgs.select("id", "rewardstatus").schema, CUSTOMER_CONTRACT) == []
    fields = ["country", "id", "industry", "name", "locality", "region", "rewardstatus"]
    for r in msgs.collect():
        value = json.loads(r.value)
        assert list(value) == fields
        assert [value[f] for f in fields] == [r[f] for f in fields]


def test_schema_violation_detected(spark):
    df = spark.createDataFrame([(1, "x")], "id long, country string")
    assert schema_violations(df.schema, CUSTOMER_CONTRACT) == ["id"]


def test_delivery_audit_finds_planted_gaps(spark):
    # Made-up messages: three identical ones of which the log holds two, plus a null key.
    sent = [(i, "customer", b"k1" if i < 3 else (None if i == 5 else b"k%d" % i), b"v" if i < 3 else b"w%d" % i)
            for i in range(8)]
    sent_df = spark.createDataFrame(sent, "position long, topic string, key binary, value binary")
    log = [("customer", k, v, p % 3, p) for p, _, k, v in sent if p not in (1, 6)]
    log_df = spark.createDataFrame(log, "topic string, key binary, value binary, partition int, offset long")
    audit = delivery_audit(sent_df, log_df)
    rows = audit.collect()
    assert len(rows) == 8
    assert sum(not r.delivered for r in rows if r.position < 3) == 1
    assert [r.delivered for r in sorted(rows, key=lambda r: r.position) if r.position >= 3] == \
        [True, True, True, False, True]
    assert all((r.partition is None) == (not r.delivered) for r in rows)
    assert tuple(audit_totals(audit).first()) == (8, 6, 2)


def test_customer_feed_run_and_audit(spark, scratch_dir):
    from clickfeed.plans.companies import audit_customer_feed, run_customer_feed
    from clickfeed.schemas import COMPANY_SCHEMA
    # Made-up company lines, with a repeated line and nulls.
    lines = [(f"co-{i % 5}", f"Name {i}", None, None, None, None, "r", "c", "it", None, 10 - i)
             for i in range(8)] + [("co-1", "Name 1", None, None, None, None, "r", "c", "it", None, 9)]
    extract = f"{scratch_dir}/extract"
    write_json_records(spark.createDataFrame(lines, COMPANY_SCHEMA), extract)
    out = f"{scratch_dir}/run"
    sent = run_customer_feed(spark, extract, out).collect()
    assert sorted(r.position for r in sent) == list(range(len(lines)))
    audit = audit_customer_feed(spark, out).collect()
    assert len(audit) == len(lines) and all(r.delivered for r in audit)
    assert tuple(spark.read.parquet(f"{out}/delivery_totals").first()) == (len(lines), len(lines), 0)
    limited = run_customer_feed(spark, extract, f"{scratch_dir}/trial", limit=3).collect()
    assert sorted(r.position for r in limited) == [0, 1, 2]


@pytest.mark.parametrize("line", ['{"id": 7, "name": "x"}', '{"id": "a", "na', '{"name": "no id"}'])
def test_customer_feed_stops_before_publishing(spark, scratch_dir, line):
    from clickfeed.plans.companies import run_customer_feed
    # Made-up records: a good one, and one that breaks the contract.
    extract = f"{scratch_dir}/extract"
    spark.createDataFrame([('{"id": "b", "src_line": 1}',), (line,)], "value string").write.text(extract)
    with pytest.raises(ValueError, match="contract"):
        run_customer_feed(spark, extract, f"{scratch_dir}/run")
    assert not path_exists(spark, f"{scratch_dir}/run")


def test_customer_feed_reads_array_files(spark, scratch_dir):
    from clickfeed.plans.companies import run_customer_feed
    # Made-up companies, with escapes, a null and a nested list that the feed leaves out.
    made = [{"id": "a", "name": 'say "hi"\n', "src_line": 2}, {"id": "b", "name": None, "src_line": 1, "tags": [1, {"x": "]"}]},
            {"id": "ü", "name": "c, d", "src_line": 3}]
    with open(f"{scratch_dir}/extract.json", "w", encoding="utf-8") as file:
        json.dump(made, file, indent=2, ensure_ascii=False)
    sent = run_customer_feed(spark, f"{scratch_dir}/extract.json", f"{scratch_dir}/run", array_file=True).collect()
    assert [(r.id, r.name) for r in sorted(sent, key=lambda r: r.position)] == [
        ("b", None), ("a", 'say "hi"\n'), ("ü", "c, d")]


@pytest.mark.parametrize("text", ['[{"id": "a"}, {"id": 7}]', '[{"id": "a"}, null]', '[{"id": "a"}, {"id": "b"'])
def test_customer_feed_refuses_bad_array_files(spark, scratch_dir, text):
    from clickfeed.plans.companies import run_customer_feed
    # Made-up arrays: a number for an id, an element that is no record, and one cut short.
    with open(f"{scratch_dir}/extract.json", "w", encoding="utf-8") as file:
        file.write(text)
    with pytest.raises(Exception, match="contract|MALFORMED"):
        run_customer_feed(spark, f"{scratch_dir}/extract.json", f"{scratch_dir}/run", array_file=True)
    assert not path_exists(spark, f"{scratch_dir}/run")


def test_rating_feed_run_quarantines_and_audits(spark, scratch_dir):
    from clickfeed.plans.ratings import audit_rating_feed, run_rating_feed
    # Made-up rating cells, good and bad, with repeated rows.
    rows = [("acme", "4"), ("acme", "4"), ("beta", "five"), (None, " 3 "), ("gam", ""), ("d", "NaN")]
    df = spark.createDataFrame(rows, "CustomerId string, Rating string")
    out = f"{scratch_dir}/ratings"
    sent = run_rating_feed(spark, df, out, now="2026-05-01 00:00:00").collect()
    assert len(sent) == 6 and {r.Timestamp for r in sent} == {"2026-05-01 00:00:00"}
    quarantined = spark.read.parquet(f"{out}/quarantine").collect()
    assert sorted(r.raw for r in quarantined) == ["NaN", "five"]
    assert all(r.violations == ["Rating"] for r in quarantined)
    audit = audit_rating_feed(spark, out).collect()
    assert len(audit) == 4 and all(r.delivered for r in audit)
