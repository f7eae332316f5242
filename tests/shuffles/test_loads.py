"""Tests that a large load does not shuffle existing rows that are absent from the batch."""

from starmart.operators import joins
from starmart.storage.tables import Table
from tests.shuffles.support import metered
from tests.support import assert_same_rows


def test_large_load_does_not_shuffle_existing_dimension(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 50)
    table = Table(spark, str(tmp_path / "table"), "id bigint")
    table.replace(spark.range(10_000))
    with metered(spark) as shuffle_metrics:
        table.append_missing(spark.range(9_900, 10_100), 200)
    assert_same_rows(table.read(), zip(range(10_100)))
    assert shuffle_metrics.rows < 1000
