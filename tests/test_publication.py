"""One switch for several tables, with tables made up for the test."""

import pytest

from splitstat.plans.io import publish
from splitstat.plans.publication import publish_run, served_run

NAMES = {"a": "own_a", "b": "own_b"}


def tables(spark, n, fail=False):
    written = yield "a", spark.range(n).withColumnRenamed("id", "x y")
    if fail:
        raise RuntimeError("made up for the test")
    yield "b", written.selectExpr("`x y` * 10 AS ten").where("ten > 0")


def served(spark):
    return spark.table("own_a").count(), spark.table("own_b").count()


def test_all_tables_switch_together_or_not_at_all(spark, tmp_path):
    publish_run(spark, tables(spark, 3), str(tmp_path), "own_run", NAMES)
    first = served_run(spark, "own_run")
    assert served(spark) == (3, 2) and spark.table("own_b").columns == ["ten"]
    with pytest.raises(RuntimeError):
        publish_run(spark, tables(spark, 5, fail=True), str(tmp_path), "own_run", NAMES)
    assert served(spark) == (3, 2) and served_run(spark, "own_run") == first
    publish_run(spark, tables(spark, 0), str(tmp_path), "own_run", NAMES)
    assert served(spark) == (0, 0) and served_run(spark, "own_run") != first


def test_single_job_and_run_take_a_name_over_from_each_other(spark, tmp_path):
    publish_run(spark, tables(spark, 3), str(tmp_path), "own_run", NAMES)
    spark.range(7).write.parquet(f"{tmp_path}/single")
    publish(spark, "own_a", f"{tmp_path}/single")
    assert served(spark) == (7, 2)
    publish_run(spark, tables(spark, 4), str(tmp_path), "own_run", NAMES)
    assert served(spark) == (4, 3)
