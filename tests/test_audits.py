"""Audits and maintenance jobs against SQL statements of the same rules."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from starling.plans import audits as A
from starling.plans import maintenance as M
from tests.oracle import assert_same, duckdb_rows, normalized

CASES = [
    (A.audit_primary_keys, A.AUDIT_PRIMARY_KEYS_SQL),
    (A.audit_play_uniqueness, A.AUDIT_PLAY_UNIQUENESS_SQL),
    (A.audit_fact_orphans, A.AUDIT_FACT_ORPHANS_SQL),
    (A.audit_required_values, A.AUDIT_REQUIRED_VALUES_SQL),
    (A.audit_string_widths, A.AUDIT_STRING_WIDTHS_SQL),
    (A.star_quality_report, A.STAR_QUALITY_REPORT_SQL),
    (M.dedupe_known_plays, M.DEDUPE_KNOWN_PLAYS_SQL),
    (M.upsert_user_levels, M.UPSERT_USER_LEVELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, data_dir, job, sql, scale):
    root = f"{data_dir}/{scale}"
    assert_same(job(spark, root), root, sql)


def test_quality_report_finds_violations(spark, data_dir):
    got = {(r.table_name, r.check): r.violations for r in A.star_quality_report(spark, f"{data_dir}/odd").collect()}
    assert len(got) == 14
    assert got[("known_plays", "duplicate_play")] > 0


def test_dedupe_is_idempotent(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    once = M.dedupe_known_plays(spark, root)
    twice = M.oldest_copy_per_play(once)
    assert normalized(once.collect()) == normalized(twice.collect())


def test_partition_by_month_round_trip(spark, data_dir):
    root = f"{data_dir}/odd"
    got = M.partition_plays_by_month(spark, root)
    src = spark.read.parquet(f"{root}/known_plays.parquet")
    assert normalized(got.drop("year", "month").collect()) == normalized(src.collect())
    bad = got.where((F.col("year") != F.year("start_time")) | (F.col("month") != F.month("start_time")))
    assert bad.count() == 0
    one = got.where((F.col("year") == 2020) & (F.col("month") == 11))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month" in plan


def test_bucketed_star_round_trip_and_shuffle_free_join(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = M.write_star_bucketed_sorted(spark, root, buckets=4)
    src = spark.read.parquet(f"{root}/known_plays.parquet")
    assert normalized(got.collect()) == normalized(src.collect())
    agg = got.groupBy("songplay_id").count()
    assert "Exchange" not in agg._jdf.queryExecution().executedPlan().toString()


def test_preview_rows_are_table_rows(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = M.preview_star_tables(spark, root).collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r.table_name, []).append(json.loads(r.row_text))
    assert set(by_table) == set(M.PREVIEWED)
    for name, shown in by_table.items():
        cols = spark.read.parquet(f"{root}/{name}.parquet").columns
        assert 1 <= len(shown) <= 5
        assert all(list(obj) == cols for obj in shown)
