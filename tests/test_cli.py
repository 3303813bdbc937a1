"""The command line runs one layer on tables named by its arguments.

Response bodies are made up for the test.
"""

import pytest

from obsflow import cli
from obsflow.plans.workspace import Workspace
from obsflow.sources import tables
from obsflow.sources.tables import CURATED_LAYOUT, SUMMARY_LAYOUT
from tests.builders import body, responses_frame


def test_three_layers_from_the_command_line(spark, scratch_dir):
    ws = Workspace(spark, "cli")
    landing = f"{scratch_dir}/landing"
    responses_frame(spark, [
        (1, 1, "Alder", 200, body(current={"time": "2024-03-01T06:00", "temperature_2m": 10.0}), None,
         "2024-03-01T06:00:05"),
        (2, 2, "Birch", 503, None, "HTTP 503", "2024-03-01T06:00:06"),
    ]).write.parquet(landing)
    raw, cur, summ = ws.name("raw"), ws.name("curated"), ws.name("summary")
    out = cli.main(["--layer", "raw", "--responses", landing, "--failures", ws.path("failures"),
                    "--raw-table", raw, "--raw-location", ws.path("raw")], spark=spark)
    assert out["counts"]["succeeded"] == 1 and out["counts"]["failed"] == 1
    out = cli.main(["--layer", "curated", "--raw-table", raw, "--curated-table", cur,
                    "--curated-location", ws.path("curated")], spark=spark)
    assert out["counts"]["new_rows"] == 1
    out = cli.main(["--layer", "summary", "--curated-table", cur, "--summary-table", summ,
                    "--summary-location", ws.path("summary"), "--staging", ws.path("staging")], spark=spark)
    assert out["counts"]["upserted"] == 1
    row = tables.read_table(spark, summ).select(*SUMMARY_LAYOUT.columns).first()
    assert (row.city, row.avg_temperature) == ("Alder", 10.0)
    assert tables.read_table(spark, cur, CURATED_LAYOUT).count() == 1


def test_missing_arguments_are_reported(spark):
    with pytest.raises(SystemExit):
        cli.main(["--layer", "summary", "--curated-table", "only_one"], spark=spark)
