"""Written files, whole conversion runs and plan properties."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from rollcall.plans import  tables
from rollcall.plans.roster import Roster
from rollcall.session import intermediate_tables, written


def part_text(path):
    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    return "".join(open(p, encoding="utf-8").read() for p in parts)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["students", "staff", "family", "classes", "enrollments"])
def test_plans_have_no_python_and_no_cartesian_product(spark, name):
    r = Roster.open(spark, data_dir("sf0.001"))
    plan = _plan(getattr(r, name))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_enrollments_are_combined_after_the_shuffle(spark):
    plan = _plan(Roster.open(spark, data_dir("sf0.001")).enrollments).split("\n")
    (shuffle,) = [i for i, step in enumerate(plan) if "Exchange hashpartitioning(class_id" in step and "user_id" in step]
    assert "Aggregate" not in plan[shuffle + 1]


def test_results_do_not_depend_on_partitioning(spark):
    root = data_dir("sf0.001")
    base = sorted(tuple(r) for r in tables.enrollments(spark, root).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted(tuple(r) for r in tables.enrollments(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


def test_keys_are_unique_and_students_have_classes(spark):
    r = Roster.open(spark, data_dir("odd"))
    assert r.classes.groupBy("class_id").count().where("count > 1").count() == 0
    assert r.enrollments.groupBy("class_id", "user_id", "role").count().where("count > 1").count() == 0
    students = r.enrollments.where(F.col("role") == "student")
    assert students.join(r.classes, "class_id", "left_anti").count() == 0
    assert r.subject_classes.where(F.length("name") > 100).count() == 0


def _folder_texts(root):
    out = {}
    for district in sorted(os.listdir(root)):
        for entity in sorted(os.listdir(os.path.join(root, district))):
            out[(district, entity)] = part_text(os.path.join(root, district, entity))
    return out


def test_intermediate_tables_go_after_an_error_and_outer_ones_stay(spark):
    with intermediate_tables(spark):
        outer = written(spark.range(3), "outer")
        with pytest.raises(ValueError, match="stop"):
            with intermediate_tables(spark):
                inner = written(spark.range(2), "inner").inputFiles()[0]
                raise ValueError("stop")
        assert not os.path.exists(inner.removeprefix("file://"))
        assert outer.count() == 3
    lasting = written(spark.range(4), "lasting")
    assert lasting.count() == 4
