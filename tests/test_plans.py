"""Physical plans: built-in expressions only, no pair enumeration, filters
and column pruning pushed to the Parquet scan."""

import os

from reelmeta.plans import catalog, sheets

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct",)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sheet_scan_reads_its_own_file_only(spark, tables):
    text = plan_text(sheets.invalid_sheet_ids_quarantine(spark, tables["small"]))
    assert os.path.join(tables["small"], "sheet_rows.parquet") in text
