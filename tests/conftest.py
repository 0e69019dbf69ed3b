import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("tag_users", "user_lines", "tag_dict", "combo_history",
          "customer", "orders", "lineitem", "part")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = (SparkSession.builder.master("local[8]")
         .appName("cohortscan-tests")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.driver.memory", "8g")
         .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
         .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield s


def duck(sf: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir(sf), f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def compare_with_sql(df, con, statement, label=""):
    """Write the Spark result to Parquet and compare it with the SQL result
    as multisets inside DuckDB (doubles rounded to 9 places)."""
    out = tempfile.mkdtemp(prefix="cmp-", dir="/tmp")
    df.write.mode("overwrite").parquet(out)
    cols = []
    for f in df.schema.fields:
        name = f'"{f.name}"'
        if f.dataType.typeName() in ("double", "float"):
            cols.append(f"round({name}, 9) AS {name}")
        else:
            cols.append(name)
    sel = ", ".join(cols)
    got = f"SELECT {sel} FROM read_parquet('{out}/*.parquet')"
    want = f"SELECT {sel} FROM ({statement})"
    n_got = con.execute(f"SELECT count(*) FROM ({got})").fetchone()[0]
    n_want = con.execute(f"SELECT count(*) FROM ({want})").fetchone()[0]
    extra = con.execute(f"SELECT * FROM (({got}) EXCEPT ALL ({want})) LIMIT 5").fetchall()
    missing = con.execute(f"SELECT * FROM (({want}) EXCEPT ALL ({got})) LIMIT 5").fetchall()
    assert n_got == n_want and not extra and not missing, \
        f"{label}: {n_got} rows vs {n_want}; extra {extra}; missing {missing}"
