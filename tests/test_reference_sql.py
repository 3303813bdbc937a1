"""Each query with a DuckDB statement of its result must return the same rows."""

import os

import pytest

from obsflow import reference_sql
from tests.compare import compare
from tests.jobs import job

FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_sql.available())
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    got, want, diff = compare(job(name)(spark, root), root, reference_sql.load(name))
    assert not diff, f"{name}: {got} rows vs {want}; differing rows {diff}"
    assert got == want
