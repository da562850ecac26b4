"""Reads of the stored ranking and of the raw change history."""

from cdc_brute_force import events
from compare import assert_same_rows
from conftest import sf_dir
from scoreline.jobs import cdc
from scoreline.specs import ANSWERS

QUIZ = ["quiz_groups", "quiz_users", "quiz_rounds", "quiz_activities", "quiz_answers"]


def test_raw_history(spark):
    path = f"{sf_dir('odd')}/change_messages.parquet"
    got = cdc.cdc_raw_history(spark, sf_dir("odd"))
    expected = []
    for position, op, before, after in events(path, "answers"):
        image = (before if op == "d" else after) or (None,) * len(ANSWERS.columns)
        expected.append((*image, op, position[-1], position[-2], position[-2].date()))
    assert_same_rows(got, [*ANSWERS.columns, "op", "offset", "timestamp", "ingest_date"], expected)
