"""Charts, open sessions, payouts, copies for people outside, undone loads and merged files."""

import json
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starling.plans import charts, loads, maintenance, sharing, star
from tests.oracle import assert_same

DAY = 86_400_000


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [(charts.weekly_song_chart, charts.WEEKLY_SONG_CHART_SQL), (charts.artist_payouts_by_month, charts.ARTIST_PAYOUTS_BY_MONTH_SQL)],
    ids=["chart", "payouts"],
)
def test_reports(spark, data_dir, scale, job, sql):
    root = f"{data_dir}/{scale}"
    assert_same(job(spark, root), root, sql)


def test_most_open_sessions_equal_a_count_at_every_start(spark):
    pick = random.Random(4)
    sessions = []
    for _ in range(300):
        first = pick.randrange(0, 4 * DAY, 900_000) - (pick.random() < 0.1)
        sessions.append((first, first + pick.choice([0, 1, 899_999, 900_000, 2 * DAY])))
    expected = defaultdict(list)
    for at in {first for first, _ in sessions} | {d * DAY for d in range(-1, 7)}:
        n = sum(first <= at <= last for first, last in sessions)
        if n:
            expected[at // DAY].append((n, -at))
    found = charts.peak_open_sessions(spark.createDataFrame(sessions, "first_ts long, last_ts long"))
    assert {r.d: (r.peak, -r.peak_ts) for r in found.select("*", F.unix_date("day").alias("d")).collect()} == {d: max(v) for d, v in expected.items()}


def test_exported_records_read_back_as_the_rows(spark, data_dir, tmp_root):
    known = loads.earlier_load(spark, f"{data_dir}/odd")
    ids = spark.createDataFrame([("97",), ("97",), ("1001",), (None,)], "user_id string")
    records = sharing.user_records({"users": known["users"], "songplays": known["songplays"]}, ids)
    found = Counter((r.table_name, json.dumps(json.loads(r.record))) for r in records.collect())
    expected = Counter()
    for name in ("users", "songplays"):
        for row in known[name].where(F.col("user_id").isin("97", "1001")).collect():
            plain = row.asDict()
            if name == "songplays":
                plain["start_time"] = row.start_time.isoformat(timespec="milliseconds")
            expected[name, json.dumps(plain)] += 1
    assert found == expected and len(found) > 2
    sharing.write_user_folders(records, f"{tmp_root}/out")
    assert spark.read.text(f"{tmp_root}/out/user_id=97").count() == records.where("user_id = '97'").count()


def test_shared_copies_join_as_before_and_only_with_one_secret(spark, data_dir):
    known = loads.earlier_load(spark, f"{data_dir}/odd")
    both = known["users"], known["songplays"]
    users, plays = sharing.pseudonymize(*both, b"one")
    assert users.columns == ["user_key", "gender", "level"]
    assert users.join(plays, "user_key").count() == both[0].join(both[1], "user_id").count() > 0
    keys = lambda secret: {r[0] for r in sharing.pseudonymize(*both, secret)[0].distinct().collect()} - {None}
    assert keys(b"one") == keys(b"one") and not keys(b"one") & keys(b"two")


def _held(wh):
    return {t: Counter(map(tuple, wh.read(t).collect())) for t in star.LOAD_ORDER}


def test_undone_loads_leave_no_trace(spark, sf001, data_dir, tmp_root):
    wh = loads.seeded_warehouse(spark, sf001, "", target=tmp_root)
    before = _held(wh)
    events, songs = loads.staged(spark, sf001)
    added = {r.table_name: r.rows_added for r in star.load_star(wh, events, songs)}
    assert {r.table_name: -r.rows_added for r in star.undo_load(wh)} == added and _held(wh) == before
    again = {r.table_name: r.rows_added for r in star.load_star(wh, events, songs)}
    assert again == added
    first = max(label for label in wh.labels("time") if label.startswith("load-"))
    with pytest.raises(Exception, match="constraint violated"):  # a play without a user
        star.load_star(wh, events.withColumn("user_id", F.when(F.col("ts") % 2 > 0, F.col("user_id"))), songs)
    star.undo_load(wh)
    star.undo_load(wh, first)
    assert _held(wh) == before and all(r.rows_added == 0 for r in star.undo_load(wh, first))


def test_merged_files_hold_the_same_rows(spark, tmp_root):
    wh = loads.new_warehouse(spark, "", tmp_root)
    rows = spark.range(5000).select(F.col("id").cast("string").alias("user_id"), F.sha2(F.col("id").cast("string"), 256).alias("first_name"))
    for k in range(6):
        wh.insert("users", rows.where(f"id % 6 = {k}"), ["user_id", "first_name"])
    wh.edit("users", lambda found: found.withColumn("gone", F.col("user_id") == "7"))
    before = Counter(map(tuple, wh.read("users").collect()))
    size = sum(wh._files(wh._parts("users")[0], wh._replaced(wh._parts("users")[0])).values())
    for target, most in ((size // 3, 8), (10 * size, 1)):
        report = maintenance.compact_tables(wh, ["users"], target).first()
        assert report.row_count == 4999 and Counter(map(tuple, wh.read("users").collect())) == before
        assert report.files_after <= most < report.files_before
        again = maintenance.compact_tables(wh, ["users"], target).first()
        assert again.files_before == again.files_after == report.files_after
        wh.insert("users", rows.limit(0), ["user_id", "first_name"])
        wh.edit("users", lambda found: found.withColumn("gone", F.lit(False)))
        for _ in range(9):
            wh.insert("users", rows.limit(0), ["user_id", "first_name"])
