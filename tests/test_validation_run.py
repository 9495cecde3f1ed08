"""The validation job's outputs and its refusal to run without the core tables."""

from __future__ import annotations

import glob
import os
import re
import shutil
from collections import Counter
from pathlib import Path

import pytest

from credence.operators.quality import issue_ledger
from credence.plans import validation
from credence.session import work_dir
from credence.sources.tables import Dataset
from tests.conftest import data_root


def test_run_writes_ledger_scorecard_and_summary(spark, tmp_path):
    out = str(tmp_path / "quality")
    validation.main([str(data_root() / "sf0.001"), out, "--min-severity", "Warning"])
    issues = spark.read.option("header", True).csv(os.path.join(out, "issues_csv"))
    assert issues.columns == ["entity", "issue", "id", "severity", "detail"]
    assert {r.severity for r in issues.select("severity").distinct().collect()} <= {"Warning", "Critical"}
    scorecard = spark.read.option("header", True).csv(os.path.join(out, "scorecard_csv"))
    assert scorecard.count() == 10
    summary = spark.read.option("header", True).csv(os.path.join(out, "summary_csv"))
    assert summary.agg({"issue_count": "sum"}).first()[0] == issues.count()


def test_missing_core_table_fails(spark, tmp_path):
    folder = tmp_path / "partial"
    folder.mkdir()
    for path in glob.glob(str(data_root() / "sf0.001" / "*.parquet")):
        if not os.path.basename(path).startswith("leads"):
            target = folder / os.path.basename(path)
            if os.path.isdir(path):
                shutil.copytree(path, target)
            else:
                shutil.copyfile(path, target)
    with pytest.raises(ValueError, match="leads"):
        validation.quality_validation_run(spark, str(folder))


def test_empty_optional_table_skips_its_rules(spark, tmp_path):
    folder = tmp_path / "no_managers"
    folder.mkdir()
    for path in glob.glob(str(data_root() / "sf0.001" / "*.parquet")):
        target = folder / os.path.basename(path)
        if os.path.basename(path).startswith("account_managers"):
            spark.read.parquet(path).limit(0).write.parquet(str(target))
        elif os.path.isdir(path):
            shutil.copytree(path, target)
        else:
            shutil.copyfile(path, target)
    issues = {r.issue for r in validation.quality_validation_run(spark, str(folder)).select("issue").distinct().collect()}
    assert "invalid_am_id" not in issues and "invalid_sam_id" in issues


def test_each_table_is_read_once_for_its_row_rules(spark):
    tables = Dataset(spark, str(data_root() / "sf0.001"))
    plan = issue_ledger(tables)._jdf.queryExecution().optimizedPlan().toString()
    reads = Counter(re.findall(r"Relation \[(\w+)#", plan))
    # Leads and sellers also count per seller; credits also have their fences and the status rule, with its windows.
    assert reads["lead_id"] == 2
    assert reads["transaction_id"] == 2


def test_the_job_leaves_its_three_outputs(spark):
    folder = str(data_root() / "sf0.001")
    ledger = validation.quality_validation_run(spark, folder, "Critical")
    newest = max(Path(work_dir(spark, "x")).parents[1].glob("quality_validation_run/*"), key=os.path.getmtime)
    assert sorted(p.name for p in newest.iterdir()) == ["issues_csv", "scorecard_csv", "summary_csv"]
    written = spark.read.option("header", True).csv(str(newest / "issues_csv"))
    assert written.count() == ledger.count() > 0 and written.columns == ledger.columns
