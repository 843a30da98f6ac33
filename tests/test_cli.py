"""The command line runs a job and refreshes a stored warehouse."""

import os
import tempfile

from wardflow.__main__ import main
from wardflow.plans.refresh import Warehouse

from tests.conftest import data_dir


def test_job_and_refresh(spark, capsys):
    folder = data_dir("sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="wardflow-cli-"), "revenue")
    assert main(["job", "kpi_revenue", "--raw", folder, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    store = os.path.join(tempfile.mkdtemp(prefix="wardflow-cli-"), "store")
    assert main(["refresh", "--raw", folder, "--store", store]) == 0
    assert main(["refresh", "--raw", folder, "--store", store]) == 0
    printed = capsys.readouterr().out
    assert "committed run 1" in printed and "skipped: nothing pending" in printed
    assert Warehouse(spark, store).table("fact_healthcare").count() > 0
