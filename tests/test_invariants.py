"""Results do not depend on how the work is partitioned."""

from sessionlens.plans.tables import Tables


def frozen(v):
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(v)
    return v


def snapshot(spark, folder):
    t = Tables.from_captured(spark, folder)
    out = {}
    for name in ("sessions", "messages", "tool_calls", "file_access", "subagents", "prompts"):
        df = t.table(name)
        rows = df.drop("id").collect() if "id" in df.columns else df.collect()
        out[name] = sorted((tuple(frozen(x) for x in r) for r in rows), key=repr)
    return out


def test_tables_independent_of_shuffle_partitions(spark, odd):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = snapshot(spark, odd)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = snapshot(spark, odd)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert few == many
