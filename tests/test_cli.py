"""The command-line runner lists every job and publishes a result as a new version."""

from __future__ import annotations

from shoplens import __main__ as cli
from shoplens.sources.tables import latest_version


def test_job_names_cover_the_entry_points():
    names = cli.job_names()
    assert "sales_on_date" in names and "stream_category_units" in names
    assert all(not n.startswith("_") for n in names)


def test_publishes_output(spark, sf001, scratch):
    cli.main(["category_units", sf001, "--output", f"{scratch}/out", "--format", "json"])
    version = latest_version(spark, f"{scratch}/out")
    assert version is not None
    assert spark.read.json(version).count() > 0


def test_input_size_is_measured(spark, sf001):
    from shoplens.model import table_path
    from shoplens.sources.tables import size_bytes
    assert size_bytes(spark, table_path(sf001, "ticket_lines")) > 0
    assert size_bytes(spark, f"{sf001}/no-such-table") == 0
