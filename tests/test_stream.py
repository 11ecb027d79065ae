"""The order change feed: batch merge and the stream, split and restarted."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from mercato.operators.star import ORDER_COLUMNS
from mercato.plans import runs
from mercato.sources import tables as T
from mercato.streaming.orders_stream import apply_change_feed, compact, current_orders


def _rows(df):
    return sorted(tuple(r) for r in df.select(*ORDER_COLUMNS).collect())


def test_upsert_is_idempotent(spark, sf001):
    m = T.Marketplace(spark, sf001)
    once = runs.merge_order_updates(m.orders.select(*ORDER_COLUMNS), m.order_updates)
    twice = runs.merge_order_updates(once, m.order_updates)
    assert _rows(once) == _rows(twice)
    assert once.select("order_id").distinct().count() == once.count()


def test_stream_in_pieces_with_restart_equals_batch_merge(spark, sf001, scratch_dir):
    m = T.Marketplace(spark, sf001)
    base = m.orders.select(*ORDER_COLUMNS)
    updates = m.order_updates
    expected = _rows(runs.merge_order_updates(base, updates))

    # Split the feed into four files in reverse time order, plus a replayed copy.
    newest_first = Window.orderBy(F.col("extracted_at").desc(), "order_id")
    ranked = updates.withColumn("piece", F.ntile(4).over(newest_first))
    feed = os.path.join(scratch_dir, "feed")
    pieces = [ranked.where(F.col("piece") == i).drop("piece") for i in range(1, 5)]
    table, checkpoint = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")

    for i, piece in enumerate(pieces[:2]):
        piece.coalesce(1).write.parquet(os.path.join(feed, f"part{i}"))
    first = apply_change_feed(spark, feed, base, table, checkpoint,
                              max_files_per_trigger=1, schema=updates.schema)
    assert first.count() >= base.count()

    for i, piece in enumerate(pieces[2:], start=2):
        piece.coalesce(1).write.parquet(os.path.join(feed, f"part{i}"))
    pieces[0].coalesce(1).write.parquet(os.path.join(feed, "replay"))
    final = apply_change_feed(spark, feed, base, table, checkpoint,
                              max_files_per_trigger=1, schema=updates.schema)
    assert _rows(final) == expected

    compact(spark, table)
    assert _rows(current_orders(spark, table)) == expected
    pieces[3].coalesce(1).write.parquet(os.path.join(feed, "late_replay"))
    again = apply_change_feed(spark, feed, base, table, checkpoint,
                              max_files_per_trigger=1, schema=updates.schema)
    assert _rows(again) == expected


def test_later_call_resumes_from_saved_progress(spark, sf0001):
    expected = _rows(runs.orders_upsert(spark, sf0001))
    assert _rows(runs.orders_change_stream(spark, sf0001)) == expected
    again = runs.orders_change_stream(spark, sf0001)
    assert _rows(again) == expected
    # The second call found nothing new, so the first one's batch is still the only one.
    batches = {part for f in again.inputFiles() for part in f.split("/") if part.startswith("batch=")}
    assert len(batches) == 1
