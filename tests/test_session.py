from functools import partial
from threading import Barrier

from clerkwork.session import run_concurrently, temporary_settings


def test_concurrent_actions_inherit_local_properties_but_do_not_share_them(spark):
    sc = spark.sparkContext
    write_barrier = Barrier(4, timeout=60)
    sc.setLocalProperty("test.inherited", "from the caller")

    def action(name: str) -> tuple[str, str]:
        sc.setLocalProperty("test.own", name)
        write_barrier.wait()
        return sc.getLocalProperty("test.own"), sc.getLocalProperty("test.inherited")

    results = run_concurrently(spark, [partial(action, name) for name in "abcd"])
    assert results == [(name, "from the caller") for name in "abcd"]
    assert sc.getLocalProperty("test.own") is None


def test_temporary_settings_restores_previous_values(spark):
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.clerkwork.test": "x"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.clerkwork.test", None) is None
