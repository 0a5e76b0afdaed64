"""Name normalization for matching in large tables, without a per-row ICU call."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatt.functions.names import is_latin
from kerbwatt.functions.text import array_of
from kerbwatt.operators.columns import with_columns_no_pushdown
from kerbwatt.operators.joins import lookup, broadcast_if_small


def with_normalized_names(
    df: DataFrame, normalize: Callable[..., Column], **sources: str
) -> DataFrame:
    """Add columns normalized with one of the ``NAME_FORMS``.

    ``sources`` maps each output column to its source column. Latin text is normalized inline, in
    generated code. Values in other scripts are deduplicated, normalized once each and joined back.
    ``df`` is read twice, so it should be materialized or cheap to recompute.
    """
    spellings = df.select(F.explode(array_of(sources.values())).alias("spelling"))
    non_latin_df = spellings.filter(~is_latin("spelling")).distinct()
    lookup_df = broadcast_if_small(
        non_latin_df.withColumn("_folded", normalize("spelling"))
    )
    latin_columns = {
        name: normalize(source, latin_only=True) for name, source in sources.items()
    }
    df = with_columns_no_pushdown(df, latin_columns)
    for name, source in sources.items():
        df = lookup(df, lookup_df.withColumnRenamed("spelling", source), [source])
        df = df.withColumn(name, F.coalesce("_folded", name)).drop("_folded")
    return df
