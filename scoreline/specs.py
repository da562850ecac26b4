"""Table specifications of the quiz database.

A ``TableSpec`` names a table, its typed columns, its key and the columns that
travel as epoch milliseconds in change events. The change-capture, upsert and
scoring code is generic over specs; the five quiz tables are one configuration.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...] | None
    epoch_millis_columns: tuple[str, ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def identity(self) -> tuple[str, ...]:
        """Columns identifying a row: the key, or every column for keyless tables."""
        return self.key if self.key else tuple(self.columns)

    def wire_schema(self) -> T.StructType:
        """Row image as it appears inside a change envelope, each value still as text."""
        return T.StructType([T.StructField(f.name, T.StringType(), True) for f in self.schema.fields])


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


GROUPS = TableSpec("groups", _schema(("groupId", T.LongType()), ("groupName", T.StringType())), ("groupId",))
USERS = TableSpec(
    "users",
    _schema(
        ("userId", T.LongType()),
        ("groupId", T.LongType()),
        ("userName", T.StringType()),
        ("image", T.StringType()),
    ),
    ("userId",),
)
ROUNDS = TableSpec(
    "rounds",
    _schema(("roundId", T.LongType()), ("roundName", T.StringType()), ("roundScoreBonus", T.DoubleType())),
    ("roundId",),
)
ACTIVITIES = TableSpec(
    "activities",
    _schema(("activityId", T.LongType()), ("roundId", T.LongType()), ("activityWeight", T.DoubleType())),
    ("activityId",),
)
ANSWERS = TableSpec(
    "answers",
    _schema(
        ("activityId", T.LongType()),
        ("userId", T.LongType()),
        ("scoreOfAccuracy", T.DoubleType()),
        ("answerDatetime", T.TimestampType()),
        ("approved", T.StringType()),
    ),
    None,
    ("answerDatetime",),
)

# Parents before children: the order tables are created, loaded and reset in.
QUIZ_TABLES: tuple[TableSpec, ...] = (GROUPS, USERS, ROUNDS, ACTIVITIES, ANSWERS)
BY_NAME: dict[str, TableSpec] = {s.name: s for s in QUIZ_TABLES}

# Column order of the source's headerless CSV files: image comes before userName.
CSV_COLUMN_ORDER: dict[str, tuple[str, ...]] = {
    "groups": ("groupId", "groupName"),
    "users": ("userId", "groupId", "image", "userName"),
    "rounds": ("roundId", "roundName", "roundScoreBonus"),
    "activities": ("activityId", "roundId", "activityWeight"),
    "answers": ("activityId", "userId", "scoreOfAccuracy", "answerDatetime", "approved"),
}

# Topic naming of the change-capture connector: <server>.<database>.<schema>.<table>.
CHANGE_TOPIC_PREFIX = "qz.quizdb.dbo."

# Broker dump columns, as the Kafka source delivers them.
BROKER_SCHEMA = _schema(
    ("key", T.BinaryType()),
    ("value", T.BinaryType()),
    ("topic", T.StringType()),
    ("partition", T.IntegerType()),
    ("offset", T.LongType()),
    ("timestamp", T.TimestampType()),
)
