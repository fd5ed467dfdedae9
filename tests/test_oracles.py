"""Each query that plain SQL can state is compared with its SQL run by DuckDB."""

import glob
import os

import duckdb
import pytest

from formwarden.oracles import oracle_queries
from formwarden.plans import batch, streams
from tests.conftest import tables
from tests.helpers import bag

SQL = oracle_queries()


def duck(sf):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(tables(sf), "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, name, sf):
    df = getattr(batch, name, None) or getattr(streams, name)
    df = df(spark, tables(sf))
    con = duck(sf)
    cur = con.execute(SQL[name])
    cols = [d[0] for d in cur.description]
    expected = cur.fetchall()
    assert cols == df.columns
    # Nested structs come back as Rows from Spark and as dicts from DuckDB.
    got = [tuple(r.asDict(recursive=True).values()) for r in df.collect()]
    assert len(got) == len(expected)
    assert bag(got) == bag(expected)
