"""Jobs compared with the reference SQL that states their result, on DuckDB."""

import os

import pytest

from tests.helpers import duck_connection, duck_rows, rows_of
from tickbar import jobs
from tickbar.oracles import reference_sql

TABLES = [
    "exchange_sessions", "market_calendar", "scheduler_runs", "universe_codes", "listing_pages",
    "minute_responses", "minute_quotes", "bar_history", "entity_documents",
]
SQL = reference_sql()


def folders(base):
    out = [f"{base}/sf0.01"]
    if os.path.isdir(f"{base}/odd"):
        out.append(f"{base}/odd")
    return out


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, name):
    for folder in folders(data_dir):
        con = duck_connection(folder, TABLES)
        expected = duck_rows(con, SQL[name])
        got = rows_of(getattr(jobs, name)(spark, folder))
        assert len(got) == len(expected), (folder, len(got), len(expected))
        assert got == expected, (folder, [r for r in got if r not in expected][:3], [r for r in expected if r not in got][:3])
