"""Each table-folder job against its DuckDB reference SQL, on clean and on dirty tables."""

import os
from pathlib import Path

import pytest

from compare import diff, duck
from anemo.plans import folder_jobs as fj

SQL_DIR = Path(fj.__file__).resolve().parent / "sql"

CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def test_every_sql_has_a_job():
    assert CASES and all(hasattr(fj, name) for name in CASES)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, folder, name):
    con = duck(folder)
    result = getattr(fj, name)(spark, folder)
    d = diff(result, con, (SQL_DIR / f"{name}.sql").read_text())
    assert d is None, d
