"""Table specifications of the music star schema and readers for stored tables.

A :class:`TableSpec` carries what the warehouse DDL declares for a table: its
column types in order, the primary key, required (NOT NULL) columns, UTF-8 byte
widths of bounded strings, and the distribution and sort keys. Spark's file
tables enforce none of these, so the specs drive the conforming casts, the
audits and the bucketed writer instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
    "decimal(18,0)": T.DecimalType(18, 0),
}


def _schema(columns: str) -> T.StructType:
    """A schema from 'name type, name type, ...' with the types of ``_TYPES``."""
    fields = []
    for part in columns.replace("decimal(18,0)", "decimal18").split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ.replace("decimal18", "decimal(18,0)")]))
    return T.StructType(fields)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    distribute_by: str | None = None
    sort_by: tuple[str, ...] = ()
    foreign_keys: dict[str, tuple[str, str]] = field(default_factory=dict)
    unique: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


STAGING_EVENTS = TableSpec(
    "staging_events",
    _schema(
        "artist_name string, auth string, first_name string, gender string, "
        "item_in_session int, last_name string, length decimal(18,0), level string, "
        "location string, method string, page string, registration string, "
        "session_id int, song string, status string, ts bigint, user_agent string, "
        "user_id string"
    ),
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    _schema(
        "num_songs int, artist_id string, artist_latitude decimal(18,0), "
        "artist_longitude decimal(18,0), artist_location string, artist_name string, "
        "song_id string, title string, duration decimal(18,0), year int"
    ),
)

SONGPLAYS = TableSpec(
    "songplays",
    _schema(
        "songplay_id bigint, start_time timestamp_ntz, user_id string, level string, "
        "song_id string, artist_id string, session_id int, location string, user_agent string"
    ),
    key=("songplay_id",),
    required=("songplay_id", "start_time", "user_id", "song_id", "artist_id"),
    widths={
        "user_id": 18,
        "level": 4,
        "song_id": 18,
        "artist_id": 18,
        "location": 1024,
        "user_agent": 1024,
    },
    distribute_by="songplay_id",
    sort_by=("user_id", "song_id", "artist_id"),
    foreign_keys={
        "start_time": ("time", "start_time"),
        "user_id": ("users", "user_id"),
        "song_id": ("songs", "song_id"),
        "artist_id": ("artists", "artist_id"),
    },
    unique=("start_time", "user_id"),
)

USERS = TableSpec(
    "users",
    _schema("user_id string, first_name string, last_name string, gender string, level string"),
    key=("user_id",),
    required=("user_id",),
    widths={"user_id": 18, "first_name": 128, "last_name": 128, "gender": 1, "level": 4},
    distribute_by="user_id",
    sort_by=("user_id",),
)

SONGS = TableSpec(
    "songs",
    _schema("song_id string, title string, artist_id string, year int, duration double"),
    key=("song_id",),
    required=("song_id",),
    widths={"song_id": 18, "title": 1024, "artist_id": 1024},
    distribute_by="song_id",
    sort_by=("artist_id",),
)

ARTISTS = TableSpec(
    "artists",
    _schema("artist_id string, name string, location string, latitude double, longitude double"),
    key=("artist_id",),
    required=("artist_id",),
    widths={"artist_id": 18, "name": 1024, "location": 1024},
    distribute_by="artist_id",
    sort_by=("artist_id",),
)

TIME = TableSpec(
    "time",
    _schema(
        "start_time timestamp_ntz, hour int, day int, week int, month int, year int, weekday int"
    ),
    key=("start_time",),
    required=("start_time",),
    distribute_by="start_time",
    sort_by=("start_time", "year", "month", "week", "day", "weekday", "hour"),
)

STAR_TABLES = {s.name: s for s in (USERS, SONGS, ARTISTS, TIME, SONGPLAYS)}
ALL_TABLES = {s.name: s for s in (STAGING_EVENTS, STAGING_SONGS, USERS, SONGS, ARTISTS, TIME, SONGPLAYS)}

# Dimension load order, then the fact, which reads the dimensions as written.
LOAD_ORDER = ("users", "songs", "artists", "time", "songplays")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast and order columns to a table spec by name (an insert's implicit cast)."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in spec.schema.fields])
