import os

from panelcast.operators.lookup import bounded_broadcast, estimated_bytes
from panelcast.session import Stage, materialize


def test_broadcast_is_size_checked(spark):
    small = spark.range(10)
    assert estimated_bytes(small) < 10_000
    hinted = bounded_broadcast(small)
    assert "broadcast" in hinted._jdf.queryExecution().logical().toString().lower()
    assert bounded_broadcast(small, max_bytes=1) is small


def test_materialize_round_trips(spark):
    df = spark.range(50).selectExpr("id", "id * 2 AS twice")
    back = materialize(df, "roundtrip")
    assert sorted(back.collect()) == sorted(df.collect())


def test_stage_adds_rows_and_drops_only_its_own(spark):
    stage = Stage(spark, "stage-test")
    stage.write(spark.range(3), "kept")
    kept = stage.write(spark.range(3, 5), "kept")
    gone = stage.write(spark.range(2), "gone")
    path = gone.inputFiles()[0]
    stage.drop("gone")
    assert sorted(r.id for r in kept.collect()) == [0, 1, 2, 3, 4]
    assert not os.path.exists(path.removeprefix("file://"))
