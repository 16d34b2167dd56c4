"""Copies of stored rows for people outside: a user's own data, and plays without names."""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.joins import broadcast_if_small
from starling.plans.loads import earlier_load, stored
from starling.session import ship_package, work_location
from starling.sources.tables import read_table

#: How records show times, with all their milliseconds and no zone.
JSON_FORMAT = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS"}


# -- a user's own data ---------------------------------------------------------------------------
def user_records(tables: dict[str, DataFrame], user_ids: DataFrame) -> DataFrame:
    """Every row of ``tables`` about the users in ``user_ids``: ``user_id``,
    ``table_name`` and ``record``, the row as a JSON object."""
    listed = broadcast_if_small(user_ids.select("user_id").distinct())
    found = None
    for name, rows in tables.items():
        record = F.to_json(F.struct(*rows.columns), JSON_FORMAT).alias("record")
        own = rows.join(listed, "user_id", "left_semi").select("user_id", F.lit(name).alias("table_name"), record)
        found = own if found is None else found.unionAll(own)
    return found


def write_user_folders(records: DataFrame, path: str) -> None:
    """Write each user's records as JSON lines to the folder ``user_id=...`` under
    ``path``, one inside for each table. A very active user's are split over tasks."""
    records.hint("rebalance", "user_id").write.partitionBy("user_id", "table_name").text(path)


def export_user_data(spark: SparkSession, root: str) -> DataFrame:
    """Hand over all rows about everyone who has confirmed a cancellation."""
    log, known = read_table(spark, root, "listen_events"), earlier_load(spark, root)
    left = log.where((F.col("page") == "Cancellation Confirmation") & (F.col("user_id") != ""))
    records = stored(user_records({"staging_events": log, "users": known["users"], "songplays": known["songplays"]}, left), "user-records")
    write_user_folders(records, work_location(spark, "user-folders"))
    return records


# -- plays without names ---------------------------------------------------------------------------
def with_user_keys(rows: DataFrame, secret: bytes) -> DataFrame:
    """``rows`` with ``user_key`` in the place of ``user_id``: a keyed digest that nobody
    can compute or test without ``secret``. The secret reaches the tasks inside the
    function, so it shows in no plan or log; a NULL id stays NULL."""

    @F.pandas_udf("string")
    def user_key(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.new(secret, i.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    ship_package(rows.sparkSession)
    return rows.select(*[user_key("user_id").alias("user_key") if c == "user_id" else c for c in rows.columns])


def pseudonymize(users: DataFrame, plays: DataFrame, secret: bytes) -> tuple[DataFrame, DataFrame]:
    """Copies of ``users`` and ``plays`` that join as before but hold no ids, names or
    other columns that lead back to a person."""
    return (
        with_user_keys(users.select("user_id", "gender", "level"), secret),
        with_user_keys(plays.drop("session_id", "location", "user_agent"), secret),
    )


def pseudonymize_listeners(spark: SparkSession, root: str, secret: bytes | None = None) -> DataFrame:
    """Write shareable copies of users and plays and return the plays. Without a
    ``secret`` a new one is drawn and forgotten, so that no later copy can be joined."""
    known = earlier_load(spark, root)
    users, plays = pseudonymize(known["users"], known["songplays"], secret or secrets.token_bytes(32))
    stored(users, "shared-users")
    return stored(plays, "shared-plays")
