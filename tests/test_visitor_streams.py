"""Cart reminders, the topic log and visitor summaries: whole answers from portions and restarts."""

import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickfeed.plans import rollups
from clickfeed.plans.journeys import browse_table
from clickfeed.schemas import HIT_COLUMNS
from clickfeed.streaming import carts, common, topic_log
from clickfeed.streaming.common import drain


def drop_in(folder, frames, start=0):
    os.makedirs(folder, exist_ok=True)
    for i, frame in enumerate(frames, start):
        frame.to_parquet(os.path.join(folder, f"part-{i:03d}.parquet"), index=False)


def portions(path, order, n):
    table = pd.read_parquet(path, dtype_backend="pyarrow").sort_values(order).reset_index(drop=True)
    size = -(-len(table) // n)
    return [table.iloc[i * size:(i + 1) * size] for i in range(n)]


def test_reminders_wait_for_late_hits(spark, scratch_dir):
    # Made-up hits: (seconds, address, events).  The last one only moves the clock.
    end = 100_000
    due = end - carts.LATENESS_SECONDS - carts.PATIENCE_SECONDS
    rows = [(due - 1, "a", "12"), (due, "b", "12"), (50_000, "c", "12"), (51_800, "c", "1"), (50_000, "d", " 12"),
            (51_801, "d", "1,12"), (50_000, "e", "12"), (50_000, "e", "12"), (50_000, None, "12"), (60_000, "f", "1,12"),
            (60_000, "g", "12"), (60_900, "g", "12"), (end, "z", "2")]
    table = pd.DataFrame([{"hit_id": i, **dict.fromkeys(HIT_COLUMNS), "hit_time_gmt": str(t), "ip": ip, "event_list": e,
                           "product_list": f"p{i}"} for i, (t, ip, e) in enumerate(rows)])
    for c in HIT_COLUMNS:
        table[c] = table[c].astype("string[pyarrow]")
    source, out, checkpoint = (f"{scratch_dir}/{n}" for n in ("source", "out", "checkpoint"))
    drop_in(source, [table, table.iloc[:8]])  # some hits again
    drain(carts.start_cart_reminders(spark, source, out, checkpoint, max_files=1))
    assert sorted(r.hit_id for r in carts.reminders(spark, out).collect()) == [0, 4, 7, 8, 11]


def test_reminders_read_hits_once_and_ignore_late_ones(spark, scratch_dir):
    # Made-up hits: (seconds, address, events).  Each list arrives on its own.
    batches = [[(50_000, None, "12"), (50_000, "a", "12"), (51_800, "a", "12"), (50_000, "b", "12"), (100_000, "z", None)],
               [(100_001, "z", None)],
               # Too late: a cart hit that would be left behind, and a purchase after a reminder.
               [(77_000, "c", "12"), (50_100, "b", "1"), (78_500, "d", "12"), (200_000, "z", None)]]
    ids = iter(range(100))
    tables = [pd.DataFrame([{"hit_id": next(ids), **dict.fromkeys(HIT_COLUMNS), "hit_time_gmt": str(t), "ip": ip, "event_list": e}
                            for t, ip, e in rows]).astype(dict.fromkeys(HIT_COLUMNS, "string[pyarrow]")) for rows in batches]
    source, out, checkpoint = (f"{scratch_dir}/{n}" for n in ("source", "out", "checkpoint"))
    read = 0
    for i, table in enumerate(tables):
        drop_in(source, [table], i)
        query = carts.start_cart_reminders(spark, source, out, checkpoint)
        drain(query)
        read += sum(p.numInputRows for p in query.recentProgress)
    assert sorted(r.hit_id for r in carts.reminders(spark, out).collect()) == [0, 2, 3, 8]
    assert read == sum(map(len, tables))


def test_reminders_across_restart_equal_one_run(spark, data_root, scratch_dir):
    path = f"{data_root}/sf0.01/browse_hits.parquet"
    source, out, checkpoint = (f"{scratch_dir}/{n}" for n in ("source", "out", "checkpoint"))
    parts = portions(path, "hit_id", 4)
    for start in (0, 2):
        drop_in(source, parts[start:start + 2], start)
        drain(carts.start_cart_reminders(spark, source, out, checkpoint, max_files=1))
    whole = carts.cart_reminder_stream(spark, f"{data_root}/sf0.01")
    got = Counter(map(tuple, carts.reminders(spark, out).collect()))
    assert got == Counter(map(tuple, whole.collect())) and max(got.values()) == 1


@pytest.mark.parametrize("broken", ["before", "after"])
def test_topic_log_survives_a_stop_while_sending(spark, data_root, scratch_dir, monkeypatch, broken):
    """The second batch breaks off before or after it reached the log, and is sent again."""
    parts = portions(f"{data_root}/sf0.01/company_records.parquet", "src_line", 3)
    source, log, checkpoint = (f"{scratch_dir}/{n}" for n in ("source", "log", "checkpoint"))
    drop_in(source, parts)
    write, sent = common.write_batch_once, []

    def stop_once(batch, path):
        sent.append(path)
        stops = path.endswith("records/batch_id=1") and sent.count(path) == 1
        if stops and broken == "before":
            batch.write.parquet(f"{log}/records/_attempt-unfinished")
            raise OSError("stopped")
        done = write(batch, path)
        if stops:
            raise OSError("stopped")
        return done

    monkeypatch.setattr(topic_log, "write_batch_once", stop_once)
    with pytest.raises(Exception, match="stopped"):
        drain(topic_log.start_customer_log(spark, source, log, checkpoint, max_files=1))
    assert topic_log.read_log(spark, log).count() in (len(parts[0]), len(parts[0]) + len(parts[1]))
    drain(topic_log.start_customer_log(spark, source, log, checkpoint, max_files=1))
    got = topic_log.customer_log(spark, log).collect()
    whole = topic_log.topic_commit_stream(spark, f"{data_root}/sf0.01").collect()
    assert Counter(got) == Counter(whole) and len(whole) == sum(map(len, parts))
    for p in range(topic_log.PARTITIONS):
        offsets = sorted(r.offset for r in got if r.partition == p)
        assert offsets == list(range(len(offsets)))


def test_daily_summaries_from_any_portions(spark, data_root, scratch_dir):
    hits = browse_table(spark, f"{data_root}/sf0.01")
    whole = rollups.visitor_rollup(spark, f"{data_root}/sf0.01").orderBy("week_start").collect()
    path = f"{scratch_dir}/days"
    for i in (2, 0, 1, 0):
        rollups.add_visitors(spark, path, hits.where(F.col("hit_id") % 3 == i))
    days = spark.read.parquet(rollups.versions.current(spark, path))
    assert days.count() == days.select("day").distinct().count()
    assert rollups.weekly_visitors(days).orderBy("week_start").collect() == whole

    seen = set()
    visits = hits.select(F.trunc(F.to_date(F.timestamp_seconds(F.expr("try_cast(trim(hit_time_gmt) as bigint)"))), "week")
                         .alias("week"), "ip", "user_agent").where("week is not null").distinct().toPandas()
    for row, (week, group) in zip(whole, visits.groupby("week"), strict=True):
        visitors = set(zip(group.ip, group.user_agent))
        assert row.week_start == week
        assert abs(row.visitors - len(visitors)) <= 0.05 * len(visitors)
        assert abs(row.returning - len(visitors & seen)) <= 0.05 * len(visitors & seen)
        seen |= visitors
