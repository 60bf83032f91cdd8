"""Every job runs on empty tables and returns no rows or only its fixed rows."""

import glob
import importlib
import os

import pytest

from sieve.__main__ import jobs

# Jobs whose result has fixed rows even without input (one row per rule, column, class or score).
FIXED_ROWS = {
    "climate.null_counts": 5,
    "esg.esg_score_stats": 3,
    "esg.score_compliance_correlation": 3,
    "planets.catalogue_summary": 3,
    "planets.describe_planets": 11,
    "planets.imputation_report": 4,
    "planets.assess_imputation": 2,
    "register.audit_register": 17,
    "register.register_profile": 36,
}


@pytest.fixture(scope="module")
def empty_root(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for path in glob.glob(os.path.join(data_dir, "sf0.001", "*.parquet")):
        spark.read.parquet(path).limit(0).write.parquet(os.path.join(root, os.path.basename(path)))
    return root


@pytest.mark.parametrize("name", jobs())
def test_job_on_empty_tables(spark, empty_root, name):
    module, _, fn = name.rpartition(".")
    job = getattr(importlib.import_module(f"sieve.plans.{module}"), fn)
    if name == "planets.catalogue_summary_from_files":
        pytest.skip("reads published files, not tables")
    result = job(spark, empty_root)
    if isinstance(result, dict):
        assert all(df.count() == FIXED_ROWS.get(f"{module}.{key}", 0) for key, df in result.items())
    else:
        assert result.count() == FIXED_ROWS.get(name, 0)
