"""Ledger steps with a fixed run time, against brute-force SQL over the same
tables, and quarantined bytes against a rebuild from the landing lines."""

import datetime as dt
import tempfile

import pytest

from tests.helpers import duck, rows
from tillroll import jobs

RUN_TIME = dt.datetime(2025, 2, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, duck(root)


@pytest.mark.parametrize("job, status", [(jobs.ledger_register, "A"), (jobs.ledger_complete, "I")])
def test_ledger_jobs_need_no_database(spark, data_dir, monkeypatch, job, status):
    def missing(spark):
        raise ValueError("no database is set")

    monkeypatch.setattr(jobs.jdbc_sinks.Database, "from_session", missing)
    assert {r.status for r in job(spark, f"{data_dir}/sf0.001").collect()} == {status}


def test_quarantine_bytes(spark, scale):
    root, con = scale
    got = {r.path: (r.verdict, r.length, bytes(r.content))
           for r in jobs.quarantine(spark, root).collect()}
    files = dict(con.execute("SELECT path, length FROM landing_files").fetchall())
    bodies = {}
    for path, _, line in sorted(con.execute("SELECT path, line_no, line FROM landing_lines").fetchall()):
        bodies.setdefault(path, []).append(line)
    assert got, "the tables hold rejected objects"
    for path, (verdict, length, content) in got.items():
        full = "".join(x + "\n" for x in bodies.get(path, [])).encode("utf-8")
        assert length == files[path]
        assert content == full[:length]
        if not path.endswith(".csv"):
            assert verdict == "not_csv"
        else:
            assert verdict in {"empty", "bad_header", "missing_columns"}
