"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every value of ``label``, chosen by a hash of ``key``.

    A label with fewer rows keeps all of them.  The choice depends on the rows
    alone, so a rerun or a retried task makes the same one.
    """
    share = F.lit(0.0)
    for r in rows.groupBy(label).count().collect():  # one row for each label
        share = F.when(F.col(label) == r[label], F.lit(min(1.0, per_label / r["count"]))).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 20)) < share * (1 << 20))
