"""Plan checks: no job evaluates Python per row, and scans read only the columns a job needs."""

import importlib
import os

import pytest

from sieve.__main__ import jobs

SKIP = {"planets.catalogue_summary_from_files"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [j for j in jobs() if j not in SKIP])
def test_no_python_evaluation(spark, data_dir, name):
    module, _, fn = name.rpartition(".")
    result = getattr(importlib.import_module(f"sieve.plans.{module}"), fn)(spark, os.path.join(data_dir, "sf0.001"))
    frames = result.values() if isinstance(result, dict) else [result]
    for df in frames:
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def _formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_projection_reaches_the_scan(spark, data_dir):
    from sieve.plans import esg, register

    root = os.path.join(data_dir, "sf0.001")
    plan = _formatted(esg.noncompliant_firms_in_year(spark, root))
    assert "EqualTo(reporting_compliance,No), EqualTo(year,2023)" in plan
    plan = _formatted(register.mean_term_by_crime_sex(spark, root))
    assert "ReadSchema: struct<sex:string,crime:string,prison_term_day:string>" in plan
