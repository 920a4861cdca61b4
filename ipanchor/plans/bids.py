"""Enrich bid requests with the location of their IP address."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipanchor.functions.coordinates import POSITION_COLUMNS
from ipanchor.keys import IP_KEYS, IP_NETWORK_KEYS
from ipanchor.operators.joins import lookup
from ipanchor.settings import COUNTRY_CODE_PATTERN
from ipanchor.sources.store import PartitionedTable
from ipanchor.stages.locations import require_one_row_per_ip, filter_located_ips


def locate_bids(bids: DataFrame, ip_locations: DataFrame) -> DataFrame:
    """Left join each bid request to the network, position and accuracy of its IP."""
    positions = filter_located_ips(require_one_row_per_ip(ip_locations)).select(
        *IP_NETWORK_KEYS, *POSITION_COLUMNS, "accuracy"
    )
    return lookup(bids, positions, IP_KEYS, "left")


class LocatedBidsTable:
    """Table of located bid requests, partitioned by day and country.

    A request's country code can be any string. Codes that are not valid partition values, such as
    the empty string, are written to the null partition and preserved in a separate column.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path, ["pday", "country_code"])

    def replace_days(self, located_bids: DataFrame) -> None:
        """Write the rows, overwriting the partition of each day present in the input."""
        country_code = F.col("country_code")
        is_valid = country_code.rlike(rf"\A{COUNTRY_CODE_PATTERN}\z")
        country_columns = {
            "country_code": F.when(is_valid, country_code),
            "odd_country_code": F.when(~is_valid, country_code),
        }
        self._table.replace(located_bids.withColumns(country_columns))

    def read(
        self, days: Iterable[int | None] | None = None, country: str | None = None
    ) -> DataFrame:
        """Read the table, pruning partitions by ``days`` and ``country`` if given."""
        df = self._table.read(days)
        if country is not None:
            df = df.filter(F.col("country_code") == country)
        country_code = F.coalesce("country_code", "odd_country_code")
        return df.withColumn("country_code", country_code).drop("odd_country_code")
