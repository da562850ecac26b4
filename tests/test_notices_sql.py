"""Notice analytics against the SQL of what they return."""

import pytest

from compare import assert_same_rows, duck_rows
from conftest import sf_dir
from scoreline.jobs import notices
from scoreline.plans.sql import expected_sql


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["stage_timings", "latency_summary", "ingest_volume_daily"])
def test_matches_expected_sql(spark, dataset, name):
    base = sf_dir(dataset)
    cols, rows = duck_rows(base, expected_sql(name), ["notice_messages"])
    assert_same_rows(getattr(notices, name)(spark, base), cols, rows)


def test_quantiles_within_rank_error(spark):
    base = sf_dir("sf0.01")
    timings = [r for r in notices.stage_timings(spark, base).collect() if r["duration_us"] is not None]
    for row in notices.approx_latency_quantiles(spark, base).collect():
        values = sorted(t["duration_us"] for t in timings if t["stage"] == row["stage"])
        n = len(values)
        assert row["n"] == n
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            below = sum(1 for v in values if v <= row[name])
            assert (q - 0.01) * n <= below <= (q + 0.01) * n + 1
