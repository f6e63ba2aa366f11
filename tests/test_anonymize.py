"""The anonymized copy joins like the original and holds none of its names."""

import hashlib
import hmac
import os

from pyspark.sql import functions as F

from sessionlens.plans.anonymize import FREE_TEXT, IDENTIFYING, anonymized, export_anonymized, key_table, pseudonym
from sessionlens.plans.tables import TABLE_NAMES, Tables
from sessionlens.schemas import TABLES

SECRET = b"made up for this test"


def test_pseudonyms_are_keyed_hashes(spark):
    df = spark.createDataFrame([("a",), ("Ä b",), ("",), (None,)], "v string")
    got = [r[0] for r in df.crossJoin(key_table(spark, SECRET)).select(pseudonym(F.col("v"), F.col("secret_key"))).collect()]
    assert got == [*(hmac.new(SECRET, v.encode(), hashlib.sha256).hexdigest() for v in ("a", "Ä b")), "", None]


def test_plans_do_not_show_the_key(spark):
    df = anonymized(spark.createDataFrame([("a",)], "uuid string"), SECRET)
    shown = df._jdf.queryExecution().toString().lower()
    for pad in (0, 0x36, 0x5C):
        key = bytes(b ^ pad for b in SECRET)
        assert key.hex() not in shown and key.decode("latin1").lower() not in shown and str(list(key))[1:-1] not in shown


def test_copy_keeps_rows_and_joins(spark, tmp_folder):
    ids = ["s1", "s1", "s2", "", None]
    frames = {}
    for name in TABLE_NAMES:
        empty = spark.createDataFrame([], TABLES[name])
        rows = spark.createDataFrame([(i,) for i in ([] if name == "prompts" else ids)], "v string")
        frames[name] = rows.select(*[(F.col("v") if f.name in FREE_TEXT + IDENTIFYING else F.lit(None)).cast(f.dataType).alias(f.name)
                                     for f in empty.schema.fields])
    profile = export_anonymized(Tables.from_frames(**frames), tmp_folder, SECRET).collect()
    for r in profile:
        kept = r["column_name"] in IDENTIFYING and r["table_name"] != "prompts"
        assert (r["rows"], r["filled"], r["distinct_values"]) == (0 if r["table_name"] == "prompts" else 5, 4 * kept, 3 * kept)
    written = [spark.read.parquet(os.path.join(tmp_folder, n)) for n in ("sessions", "messages")]
    assert written[0].join(written[1], "session_id").count() == 6
    assert written[0].where("session_id in ('s1', 's2') or summary is not null").isEmpty()
