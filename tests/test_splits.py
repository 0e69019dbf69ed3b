"""Jobs that write two tables or report a count."""

import glob
import logging
import os

import pytest
from cohortscan.plans import jobs
from cohortscan.session import checkpoint_root
from cohortscan.sources.files import read_table
from conftest import data_dir


@pytest.mark.parametrize("job, folder, source", [
    (jobs.typed_user_validation, "checked-users", "tag_users"),
    (jobs.history_integrity_check, "checked-history", "combo_history"),
    (jobs.user_line_quarantine, "checked-lines", "user_lines"),
])
def test_every_row_lands_in_one_table(spark, job, folder, source):
    bad = job(spark, data_dir("odd"))
    newest = max(glob.glob(f"{checkpoint_root(spark)}/{folder}-*"), key=os.path.getmtime)
    clean = spark.read.parquet(f"{newest}/clean")
    assert "reason" not in clean.columns and bad.where("reason IS NULL").count() == 0
    assert clean.count() > 0 and bad.count() > 0
    assert clean.count() + bad.count() == read_table(spark, data_dir("odd"), source).count()


def test_export_reports_users_left_out(spark, caplog):
    with caplog.at_level(logging.INFO):
        written = jobs.users_export_by_month(spark, data_dir("odd")).count()
    users = read_table(spark, data_dir("odd"), "tag_users")
    assert f"{users.where('fx IS NULL').count()} users without an outcome" in caplog.text
    assert written <= users.where("fx IS NOT NULL").count()


def test_name_lookup_reports_its_matches(spark, caplog):
    with caplog.at_level(logging.INFO):
        found = jobs.catalog_name_lookup(spark, data_dir("sf0.001")).collect()
    names = read_table(spark, data_dir("sf0.001"), "tag_dict").where(f"name = '{jobs.LOOKUP_NAME}'")
    assert sorted(r["id"] for r in found) == sorted(r["id"] for r in names.collect())
    assert f"{len(found)} tags are named" in caplog.text
