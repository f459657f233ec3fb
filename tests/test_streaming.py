"""File streams: restarts and re-delivered files stage each file once."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from orders_fixture import GOLDEN_WEEK, order_rows

from tillroll.plans import facts, retention, retention_totals, staging
from tillroll.sinks.tables import Warehouse
from tillroll.streaming import ingest


def _staged_rows(df):
    return sorted(
        (r["source_file"], r["line_no"], r["uniq_id"], r["status"], str(r["payment_amount"]))
        for r in df.collect()
    )


def test_restarts_and_redelivery_stage_each_file_once(spark):
    day1 = order_rows(spark, GOLDEN_WEEK[:6], "increments/a/20220506_user_order_log.csv")
    day2 = order_rows(spark, GOLDEN_WEEK[6:], "increments/b/20220509_user_order_log.csv", first_id=100)
    landing = tempfile.mkdtemp(prefix="run-")
    wh = Warehouse.fresh(spark, "t")
    checkpoint = wh.scratch_path("stream_checkpoint")
    handler = ingest.fact_handler(wh)
    # Wave 1, then a restart with wave 2 and a second delivery of the first file.
    for wave in (day1, day2.unionByName(day1)):
        wave.coalesce(1).write.mode("append").parquet(landing)
        stream = ingest.file_stream(spark, landing, day1.schema, max_files_per_trigger=1)
        ingest.run_available(stream, handler, checkpoint)
    got = _staged_rows(wh.read(staging.staged_orders_table(wh)))
    want = _staged_rows(staging.staged_orders(day1.unionByName(day2)))
    assert got == want
    # The fact holds one row per staged order, late rows included.
    assert facts.read_fact(wh).count() == len(want)


def test_mart_from_stored_totals_equals_a_full_computation(spark):
    a, b = "increments/a/20220506_user_order_log.csv", "increments/b/20220510_user_order_log.csv"
    moved = [(u, "2022-05-16 08:00:00", *rest) for u, _, *rest in GOLDEN_WEEK[2:4]]
    waves = [
        order_rows(spark, GOLDEN_WEEK[:8], a),
        # Late rows of the first week, then its file once more with other dates.
        order_rows(spark, GOLDEN_WEEK[8:], b),
        order_rows(spark, GOLDEN_WEEK[:1] + moved, a),
    ]
    wh = Warehouse.fresh(spark, "t")
    handle = ingest.retention_handler(wh)
    for number, wave in enumerate(waves):
        handle(wave, number)
        staged = wh.read(staging.staged_orders_table(wh))
        cal = facts.calendar(spark)
        want = Counter(map(tuple, retention.retention_rows(facts.fact_rows(staged, cal), cal).collect()))
        assert want and Counter(map(tuple, retention.read_mart(wh).collect())) == want


def test_a_stopped_refresh_is_made_up_for(spark, monkeypatch):
    name = "increments/a/20220506_user_order_log.csv"
    wh = Warehouse.fresh(spark, "t")
    handle = ingest.retention_handler(wh)
    handle(order_rows(spark, GOLDEN_WEEK[:4], name), 0)
    later = order_rows(spark, [("n1", "2022-06-01 08:00:00", 1, 1, 1, 1, "1.00", "shipped")], name)
    monkeypatch.setattr(retention_totals, "refresh_from_totals", lambda wh, weeks: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        handle(later, 1)
    monkeypatch.undo()
    handle(later, 1)
    # The first version's week has no rows any more.
    assert [r["period_id"] for r in retention.read_mart(wh).collect()] == [22]


def test_a_limit_in_bytes_decides_how_many_files_a_batch_takes(spark):
    landing = tempfile.mkdtemp(prefix="run-")
    rows = order_rows(spark, GOLDEN_WEEK[:3], "increments/a/20220506_user_order_log.csv")
    for _ in range(3):
        rows.coalesce(1).write.mode("append").parquet(landing)
    for limit, want in ((1, [3, 3, 3]), (1 << 30, [9])):
        sizes = []
        stream = ingest.file_stream(spark, landing, rows.schema, max_bytes_per_trigger=limit)
        ingest.run_available(stream, lambda batch, _, sizes=sizes: sizes.append(batch.count()), tempfile.mkdtemp(prefix="run-"))
        assert sizes == want


def test_staging_keeps_rows_in_between_as_compressed_tables(spark, monkeypatch):
    # Checkpoints hold whole rows uncompressed, several times the size of a table.
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda *_, **__: pytest.fail("an uncompressed copy"))
    wh = Warehouse.fresh(spark, "t")
    rows = order_rows(spark, GOLDEN_WEEK, "increments/a/20220506_user_order_log.csv")
    for _ in range(2):
        staging.stage_order_rows(wh, rows)
    assert _staged_rows(wh.read(staging.staged_orders_table(wh))) == _staged_rows(staging.staged_orders(rows))
