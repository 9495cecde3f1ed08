"""Results that must not depend on an interrupted switch, on input splits or on rounding twice."""

from decimal import Decimal

import pytest
from credence.operators.ordering import stored_row_ids
from credence.operators.quality import credit_amount_outliers_approx
from credence.sources.store import SnapshotStore


@pytest.mark.parametrize("step", ["_write_text", "_put"])
def test_interrupted_publish_keeps_the_table(spark, tmp_path, monkeypatch, step):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    store.write("t", spark.range(3))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(store, step, stop)
        with pytest.raises(KeyboardInterrupt):
            store.publish("t", "never")
    assert store.read("t").count() == 3
    store.write("t", spark.range(5))
    assert SnapshotStore(spark, str(tmp_path / "store")).read("t").count() == 5


def test_row_ids_do_not_follow_input_splits(spark, tmp_path):
    for name, rows in (("a", 4000), ("b", 10), ("c", 900)):
        spark.range(rows).selectExpr("id % 7 as k", "id as v").coalesce(1).write.option("parquet.block.size", 4096).parquet(f"{tmp_path}/{name}")
    ids = []
    for size in ("128m", "4k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            table = spark.read.parquet(*(f"{tmp_path}/{name}" for name in "abc"))
            ids.append(sorted(map(tuple, stored_row_ids(table).collect())))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert ids[0] == ids[1] and [row[0] for row in ids[0]] == list(range(1, 4911))


@pytest.mark.parametrize("amounts, expected", [(range(1, 91), {1, 90}), ([5] * 300, set()), ([5] * 300 + [1, 9], {1, 9}), ([7], set()), ([], set())])
def test_approximate_fences_lie_between_amounts(spark, amounts, expected):
    rows = [(i, 1, Decimal(a)) for i, a in enumerate(amounts)]
    credits = spark.createDataFrame([*rows, (999, 1, None)], "credit_id long, seller_id long, amount decimal(18,2)")
    found = {int(r.id) for r in credit_amount_outliers_approx(credits).collect()}
    assert found == {i for i, a in enumerate(amounts) if a in expected}
