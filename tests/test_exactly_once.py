"""Stopped commits, replayed batches, late events and session time zones."""

import pytest

from starling.operators.history import empty_history, merge_level_history
from starling.sources.warehouse import Warehouse

DAY = 86_400_000
START = 1_614_556_800_000  # 2021-03-01 00:00 UTC


@pytest.fixture(params=["UTC", "America/New_York", "Asia/Tokyo"])
def zone(request, spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_edits_touch_only_files_that_hold_a_row_concerned(spark, tmp_root):
    wh = Warehouse(spark, tmp_root, specs={})
    for part in range(3):
        wh.append("t", spark.range(part * 10, part * 10 + 10).coalesce(1), top_id=part * 10 + 9)
    gone = lambda rows: rows.withColumn("gone", rows["id"].isin(12, 14))
    wh.edit("t", gone, spark.range(100, 102), top_id=101)
    assert wh.highest_id("t", "id") == 101
    expected = sorted({*range(30), 100, 101} - {12, 14})
    for again in (wh, Warehouse(spark, tmp_root, specs={})):
        rows = again.read("t").selectExpr("id", "_metadata.file_path AS file").collect()
        assert sorted(r.id for r in rows) == expected
        assert {r.id for r in rows if "-edit-" in r.file} == {*range(10, 20), 100, 101} - {12, 14}
    wh.edit("t", gone)  # nothing is left to remove
    assert len(wh._parts("t")[0]) == 4


def test_only_files_written_in_this_run_are_deleted(spark, tmp_root):
    first, second = (Warehouse(spark, tmp_root, specs={}) for _ in range(2))
    first.append("t", spark.range(5).coalesce(1))
    second.edit("t", lambda rows: rows.withColumn("gone", rows["id"] == 3))
    left = second.purge("t")
    assert len(left) == 1 and spark.read.parquet(*left).count() == 5
    assert first.purge("t") == [] and first.purge("t") == []
    assert sorted(r.id for r in second.read("t").collect()) == [0, 1, 2, 4]
    second.replace("t", spark.range(2))
    assert second.purge("t") == [] and [r.id for r in second.read("t").orderBy("id").collect()] == [0, 1]


def test_large_tables_of_ids_are_not_read_for_the_highest(spark, tmp_root):
    wh = Warehouse(spark, tmp_root, specs={})
    wh.append("t", spark.range(7))
    assert wh.highest_id("t", "id") == 6
    wh.append("t", spark.range(3), top_id=50)
    assert wh.highest_id("t", "id") == 50
    wh.replace("t", spark.range(3))
    assert wh.highest_id("t", "id") == 2 and wh.highest_id("absent", "id") == 0


def test_history_does_not_depend_on_the_order_of_arrival(spark):
    events = [("u", 1, "free"), ("u", 5, "paid"), ("u", 8, "paid"), ("u", 7, "free"), ("v", 2, "free")]
    frame = lambda rows: spark.createDataFrame(rows, "user_id string, ts long, level string")
    history = empty_history(spark)
    for k in range(len(events)):
        history = merge_level_history(history, frame(events[k : k + 1]), frame(events[: k + 1])).checkpoint()
    whole = merge_level_history(empty_history(spark), frame(events), frame(events))
    assert sorted(history.collect()) == sorted(whole.collect())
    assert [r.valid_from for r in history.where("user_id = 'u'").orderBy("valid_from").collect()] == [1, 5, 7, 8]
