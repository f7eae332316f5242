"""Tests that user erasure rewrites other users' plays without shuffling them."""

from starmart.incremental.erasure import UserErasure
from starmart.plans.build import write_fact
from starmart.sources.inputs import read_staging
from starmart.storage.warehouse import Warehouse
from tests.shuffles.support import N_PLAYS, make_catalogue, metered, make_skewed_plays
from tests.support import assert_same_rows, create_df, collect_rows, write_tables


def test_remaining_plays_are_not_shuffled(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", logdata=make_skewed_plays(), songs=make_catalogue()
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.claim()
    fact_table = warehouse.published_star().fact
    write_fact(fact_table, *read_staging(spark, data_dir))
    expected = collect_rows(fact_table.read().filter("sp_user_id != '7'"))
    with metered(spark) as shuffle_metrics:
        UserErasure(warehouse, create_df(spark, "userid string", [("7",)])).run()
    assert_same_rows(fact_table.read(), expected)
    assert shuffle_metrics.rows < N_PLAYS / 10
