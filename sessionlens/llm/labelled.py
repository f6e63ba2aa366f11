"""Drawing a bounded sample of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.checkpoints import cut_lineage


def sample_labels(labels: DataFrame, label_col: str, max_rows: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``max_rows`` rows of ``id`` and ``label`` (0 or 1), the same ones each time.

    Rows without id or label are left out; of a repeated id, the largest label holds.
    """
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
             .where("id is not null and label in (0, 1)").groupBy("id").agg(F.max("label").alias("label")))
    return cut_lineage(known.orderBy(F.xxhash64("id"), "id").limit(max_rows))
