"""The command-line runner writes a job's result and refuses to overwrite."""

import pytest

from outage_claims.__main__ import main
from outage_claims.operators.corrections import first_correction_per_incident, load_corrections
from outage_claims.session import new_work_dir
from outage_claims.sources import tables
from tests.conftest import tables_dir


def test_runner_takes_one_clerks_parameters(spark):
    out, source = new_work_dir(spark, "test-cli"), tables_dir("sf0.01")
    record = tables.read_tickets(spark, source).where("incident_id LIKE 'INC%' AND sr_num LIKE 'SR%'").first()
    main(["lookup", source, f"{out}/lookup", "--sr", record["sr_num"]])
    found = spark.read.parquet(f"{out}/lookup")
    assert {r["sr"] for r in found.select("sr").collect()} == {record["sr_num"]}
    main(["report", source, f"{out}/report", "--start", "2024-02-01", "--end", "2024-01-01"])
    assert spark.read.parquet(f"{out}/report").isEmpty()


def test_runner_corrects_only_the_named_page(spark):
    out, source = new_work_dir(spark, "test-cli"), tables_dir("sf0.01")
    loaded, _ = load_corrections(tables.read_corrections(spark, source))
    first = first_correction_per_incident(loaded).where("sr IS NOT NULL AND sr != ''")
    page = first.agg({"batch_id": "min"}).first()[0]
    main(["correct", source, f"{out}/page", "--page", str(page)])
    shown = {r[0] for r in spark.read.parquet(f"{out}/page").select("sr").distinct().collect()}
    on_page = {r[0] for r in first.where(first["batch_id"] == page).select("sr").distinct().collect()}
    assert shown and shown <= on_page
