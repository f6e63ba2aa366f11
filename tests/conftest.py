import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA = os.environ["TEST_DATA_DIR"]
AS_OF = "2026-12-01"
# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join([os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
                                            *filter(None, [os.environ.get("PYTHONPATH")])])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = (SparkSession.builder.master("local[4]")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
         .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
         .config("sessionlens.as_of", AS_OF)
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield s


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(DATA, "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(DATA, "odd")


@pytest.fixture
def tmp_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def lines_df(spark, rows):
    """Captured-line rows from (file_path, line_no, record or raw text[, shipped_at])."""
    import datetime as dt
    out = []
    for r in rows:
        path, no, rec = r[0], r[1], r[2]
        shipped = r[3] if len(r) > 3 else dt.datetime(2026, 11, 20, 12, 0, 0)
        text = rec if isinstance(rec, str) else json.dumps(rec)
        out.append((path, no, text, shipped))
    return spark.createDataFrame(out, "file_path string, line_no bigint, line string, shipped_at timestamp_ntz")
