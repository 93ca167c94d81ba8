"""The payout ledger: whole appends, no payout twice, masks by role."""

import pytest

from plantwatch.plans import operations as o
from plantwatch.sources.commits import append_together, read_committed
from tests.helpers import assert_same, sf_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_result_sql(spark, folder):
    assert_same(o.payout_ledger(spark, sf_dir(folder)), o.PAYOUT_LEDGER_SQL, sf_dir(folder))


def test_a_second_run_adds_nothing_and_roles_change_masks_only(spark, tmp_path):
    store, data = str(tmp_path), sf_dir("sf0.001")
    first = o.payout_ledger(spark, data, "ADMIN", store).toPandas()
    second = o.payout_ledger(spark, data, "GUEST", store).toPandas()
    assert len(first) == len(second) and first.transaction_id.str.len().dropna().eq(64).all()
    assert set(second.factory_id) == {"***MASKED***"} and second.reward_amount_usd.isna().all()
    assert second.transaction_id.dropna().str.fullmatch("[0-9a-f]{8}[.]{3}[0-9a-f]{4}").all()
    open_columns = ["payout_date", "reward_type", "compliance_period", "avg_compliance_score", "payout_status"]
    order = lambda frame: sorted(map(repr, frame[open_columns].itertuples(index=False)))
    assert order(first) == order(second)


def test_readers_see_whole_appends_only(spark, tmp_path):
    store = str(tmp_path)
    rows = lambda *keys: spark.createDataFrame([(k,) for k in keys], "k string")
    assert read_committed(spark, store, "a") is None
    append_together(spark, store, {"a": (rows("x", None), ["k"]), "b": (rows("p"), ["k"])})
    # What a run leaves behind that stops before its commit.
    rows("lost").write.parquet(f"{store}/a/unfinished")
    append_together(spark, store, {"a": (rows("x", "y", None), ["k"])})
    assert sorted(str(r.k) for r in read_committed(spark, store, "a").collect()) == ["None", "x", "y"]
    assert read_committed(spark, store, "b").count() == 1
