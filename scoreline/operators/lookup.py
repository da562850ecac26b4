"""Document-style lookups over DataFrames.

``lookup_nested`` is a left equi-join that gathers the matching rows of the
other side into an array column (empty, never null, when nothing matches);
``unwind`` turns such an array back into one row per element, dropping rows
whose array is empty. The matches are grouped on the foreign side before the
join, so each key's array is built once; use it only where a key's matches
form a small, bounded list (a round's activities), never for open-ended fans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_nested(
    left: DataFrame,
    right: DataFrame,
    local_field: str,
    foreign_field: str,
    as_field: str,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    cols = list(fields) if fields is not None else [c for c in right.columns]
    element = F.struct(*[F.col(c) for c in cols])
    gathered = right.groupBy(F.col(foreign_field).alias("_lookup_key")).agg(F.collect_list(element).alias("_matches"))
    joined = left.join(gathered, left[local_field].eqNullSafe(gathered["_lookup_key"]), "left")
    empty = F.array().cast(gathered.schema["_matches"].dataType)
    return joined.withColumn(as_field, F.coalesce(F.col("_matches"), empty)).drop("_lookup_key", "_matches")


def unwind(df: DataFrame, path: str, alias: str | None = None) -> DataFrame:
    """One row per element of the array column ``path``; empty arrays drop the row."""
    return df.withColumn(alias or path, F.explode(F.col(path)))
