"""Streaming jobs: results equal the batch jobs, across a stop and a restart with
new files arriving in between."""

import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickfeed.plans.clickstream import purchase_rows
from clickfeed.plans.ratings import rating_messages
from clickfeed.sources.files import conform_hits
from clickfeed.streaming import feeds, hits
from clickfeed.streaming.common import drain
from compare import data_root


def _split(df: pd.DataFrame, order: str, parts: int):
    df = df.sort_values(order, kind="stable").reset_index(drop=True)
    size = -(-len(df) // parts)
    return [df.iloc[i * size:(i + 1) * size] for i in range(parts)]


def _drop_in(folder, frames, start):
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(frames, start):
        f.to_parquet(os.path.join(folder, f"part-{i:03d}.parquet"), index=False)


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


def _two_runs(start, source, frames, out, cp):
    _drop_in(source, frames[:2], 0)
    drain(start(source, out, cp))
    _drop_in(source, frames[2:], 2)
    drain(start(source, out, cp))


def test_purchase_stream_restart(spark, small, scratch_dir):
    table = pd.read_parquet(os.path.join(small, "hit_log.parquet"), dtype_backend="pyarrow")
    src, out, cp = (f"{scratch_dir}/{n}" for n in ("src", "out", "cp"))
    _two_runs(lambda s, o, c: hits.start_purchase_stream(spark, s, o, c, max_files=1),
              src, _split(table, "hit_id", 4), out, cp)
    batch = purchase_rows(conform_hits(spark.read.parquet(os.path.join(small, "hit_log.parquet"))))
    assert Counter(map(tuple, spark.read.parquet(out).collect())) == Counter(map(tuple, batch.collect()))


def test_dedup_stream_drops_later_copies(spark, small, scratch_dir):
    table = pd.read_parquet(os.path.join(small, "hit_log.parquet"), dtype_backend="pyarrow")
    frames = _split(table, "hit_id", 3)
    frames.append(table.sample(50, random_state=1))  # redelivered copies in a later file
    src, out, cp = (f"{scratch_dir}/{n}" for n in ("src", "out", "cp"))
    _two_runs(lambda s, o, c: hits.start_dedup_stream(spark, s, o, c), src, frames, out, cp)
    got = spark.read.parquet(out)
    ids = [r.hit_id for r in got.select("hit_id").collect()]
    assert len(ids) == len(set(ids)) == table.hit_id.nunique()


def test_customer_stream_positions_continue(spark, small, scratch_dir):
    table = pd.read_parquet(os.path.join(small, "company_records.parquet"), dtype_backend="pyarrow")
    src, out, cp = (f"{scratch_dir}/{n}" for n in ("src", "out", "cp"))
    _two_runs(lambda s, o, c: feeds.start_customer_stream(spark, s, o, c, max_files=1),
              src, _split(table, "src_line", 4), out, cp)
    got = spark.read.parquet(f"{out}/messages").select("position", "id", "rewardstatus").collect()
    order = table.sort_values("src_line", kind="stable").reset_index(drop=True)
    assert sorted(r.position for r in got) == list(range(len(table)))
    by_pos = {r.position: r for r in got}
    for p, row in order.iterrows():
        assert by_pos[p].id == row.id
        assert by_pos[p].rewardstatus == ("Gold" if p % 3 == 0 else "Platinum" if p % 5 == 0 else "Silver")


def test_rating_stream_matches_batch(spark, small, scratch_dir):
    table = pd.read_parquet(os.path.join(small, "rating_rows.parquet"), dtype_backend="pyarrow")
    src, out, cp = (f"{scratch_dir}/{n}" for n in ("src", "out", "cp"))
    _two_runs(lambda s, o, c: feeds.start_rating_stream(spark, s, o, c), src,
              [table.iloc[i::4] for i in range(4)], out, cp)
    cols = ["key", "CustomerId", "Rating"]
    got = feeds.read_rating_stream(spark, out)
    batch = rating_messages(spark.read.parquet(os.path.join(small, "rating_rows.parquet")))
    assert Counter(map(tuple, got.select(*cols, F.col("accepted").cast("boolean")).collect())) == \
        Counter(map(tuple, batch.select(*cols, "accepted").collect()))
    stamps = got.select("Timestamp").distinct().count()
    assert 1 <= stamps <= 4


def test_sales_stream_keys_never_change(spark, small, scratch_dir):
    table = pd.read_parquet(os.path.join(small, "order_exports.parquet"), dtype_backend="pyarrow")
    frames = [table.iloc[i::3] for i in range(3)]
    src, out, cp = (f"{scratch_dir}/{n}" for n in ("src", "out", "cp"))
    _drop_in(src, frames[:2], 0)
    schema = spark.read.parquet(os.path.join(small, "order_exports.parquet")).schema
    drain(feeds.start_sales_stream(spark, src, out, cp, schema=schema))
    first = {r.key for r in spark.read.parquet(f"{out}/messages").select("key").collect()}
    _drop_in(src, frames[2:], 2)
    drain(feeds.start_sales_stream(spark, src, out, cp, schema=schema))
    keys = [r.key for r in spark.read.parquet(f"{out}/messages").select("key").collect()]
    assert len(keys) == len(set(keys)) == len(table)
    assert first <= set(keys)


def test_hourly_counts_within_bounds(spark, small, scratch_dir):
    table = pd.read_parquet(os.path.join(small, "hit_log.parquet"), dtype_backend="pyarrow")
    src, out, cp = (f"{scratch_dir}/{n}" for n in ("src", "out", "cp"))
    _two_runs(lambda s, o, c: hits.start_hourly_counts(spark, s, o, c, max_files=1),
              src, _split(table, "hit_id", 4), out, cp)
    got = {r.window_start: r.hits for r in hits.hourly_counts_table(spark, out).collect()}
    uniq = table.drop_duplicates("hit_id").sort_values("hit_id")
    t = pd.to_numeric(uniq.hit_time_gmt.str.strip().where(
        uniq.hit_time_gmt.str.strip().str.fullmatch(r"[0-9]+", na=False)), errors="coerce")
    uniq = uniq.assign(t=t).dropna(subset=["t"])
    prior = uniq.t.cummax().shift(1)
    on_time = (prior.isna()) | (uniq.t >= prior - 7200)
    window = pd.to_datetime((uniq.t // 3600 * 3600).astype("int64"), unit="s")
    total = uniq.groupby(window).size()
    sure = uniq[on_time.values].groupby(window[on_time.values]).size()
    for w, n in total.items():
        low = int(sure.get(w, 0))
        if low:
            assert low <= got.get(w.to_pydatetime(), 0) <= n
    assert all(got[w] <= total.get(pd.Timestamp(w), 0) for w in got)


def test_visit_stream_emits_batch_visits(spark, small, scratch_dir):
    from clickfeed.plans.visits import visit_sessions
    table = pd.read_parquet(os.path.join(small, "hit_log.parquet"), dtype_backend="pyarrow")
    src, out, cp = (f"{scratch_dir}/{n}" for n in ("src", "out", "cp"))
    _two_runs(lambda s, o, c: hits.start_visit_stream(spark, s, o, c, lateness="30 days",
                                                       max_files=1),
              src, _split(table, "hit_id", 4), out, cp)
    cols = ["ip", "user_agent", "visit_no", "visit_start", "visit_end", "hits", "purchase_hits"]
    streamed = Counter(map(tuple, hits.visit_table(spark, out).select(*cols).collect()))
    batch = Counter(map(tuple, visit_sessions(spark, small).select(*cols).collect()))
    assert streamed == batch


def test_interrupted_batch_is_written_once(spark, scratch_dir):
    from clickfeed.streaming.common import publish_batch
    messages = spark.range(10).select(F.col("id").cast("string").alias("key"), F.encode(
        F.col("id").cast("string"), "UTF-8").alias("framed"))
    # Files of a try that never finished, made up for the test.
    messages.write.parquet(f"{scratch_dir}/messages/_attempt-lost")
    for _ in range(2):
        publish_batch(messages, "t", scratch_dir, 0)
    assert spark.read.parquet(f"{scratch_dir}/messages").count() == 10
    assert spark.read.parquet(f"{scratch_dir}/topic").count() == 10


def test_streams_read_text_files(spark, small, scratch_dir):
    from clickfeed.schemas import HIT_COLUMNS
    from clickfeed.sources.files import write_delimited
    hits_table = spark.read.parquet(os.path.join(small, "hit_log.parquet"))
    tsv = f"{scratch_dir}/tsv"
    for i, part in enumerate(hits_table.randomSplit([0.5, 0.5], seed=3)):
        write_delimited(part.select(*HIT_COLUMNS), f"{tsv}/drop={i}", sep="\t")
    out, cp = f"{scratch_dir}/out", f"{scratch_dir}/cp"
    drain(hits.start_purchase_stream(spark, f"{tsv}/*", out, cp, fmt="tsv"))
    batch = purchase_rows(conform_hits(hits_table))
    assert Counter(map(tuple, spark.read.parquet(out).collect())) == Counter(map(tuple, batch.collect()))

    ratings = spark.read.parquet(os.path.join(small, "rating_rows.parquet"))
    csv = f"{scratch_dir}/csv"
    write_delimited(ratings, f"{csv}/drop=0")
    r_out, r_cp = f"{scratch_dir}/r_out", f"{scratch_dir}/r_cp"
    drain(feeds.start_rating_stream(spark, f"{csv}/*", r_out, r_cp, fmt="csv"))
    cols = ["key", "CustomerId", "Rating"]
    got = feeds.read_rating_stream(spark, r_out).select(*cols, F.col("accepted").cast("boolean"))
    want = rating_messages(ratings.na.replace("", None)).select(*cols, "accepted")
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
