"""Fill in missing report rows with zero counts."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def fill_missing_counts(
    counts: DataFrame,
    countries: Sequence[str],
    dimension_values: Sequence[tuple] = ((),),
    dimension_ddl: str = "",
) -> DataFrame:
    """Return ``counts`` for every country and ``dimension_values`` tuple, with zeros where missing.

    ``dimension_ddl`` is the schema of those tuples, such as a stage or a setting. The join keys are
    the country and any dimension columns that are also present in ``counts``.
    """
    schema = StructType.fromDDL(f"country_code string, {dimension_ddl}".rstrip(", "))
    rows = [
        dict(zip(schema.names, (country, *values)))
        for country in countries
        for values in dimension_values
    ]
    expected = counts.sparkSession.createDataFrame(pa.Table.from_pylist(rows), schema)
    keys = [name for name in schema.names if name in counts.columns]
    return expected.join(counts, keys, "left").fillna(0)
