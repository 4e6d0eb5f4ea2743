"""Physical plans: equality joins, pushed filters, partial aggregation, no Python, no work per request."""

import re

from outage_claims.operators import match
from outage_claims.plans import history
from outage_claims.session import new_work_dir
from outage_claims.sources import tables
from tests.conftest import tables_dir

SF = tables_dir("sf0.01")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark):
    t, c = tables.read_tickets(spark, SF), tables.read_catalogue(spark, SF)
    plan = _plan(match.match_products(t, c))
    assert "ReadSchema: struct<sr_num:string,incident_id:string,asset_description:string>" in plan


def _aggregates(df, key):
    """The aggregates of a plan whose keys include ``key``."""
    return [a for a in re.findall(r"Aggregate\(keys?=\[.*", _plan(df)) if key in a.split("], functions")[0]]


def test_outdated_report_rows_need_no_grouping(spark):
    versions = history.write_history(tables.read_corrections(spark, SF), new_work_dir(spark, "test"))
    found = history.outdated_reports(versions, tables.read_tickets(spark, SF), tables.read_report_runs(spark, SF))
    assert not any("incident_id" in a for a in _aggregates(found, "run_id"))
