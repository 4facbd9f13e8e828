"""Column expressions for order line validation, row hashing and dataset checksums."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from orderloom.model import REQUIRED_COLUMNS


def is_complete() -> Column:
    """Check that all required columns are non-null.

    City, country and contact number are optional. Empty strings count as present.
    """
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS))


def null_columns() -> Column:
    """Return the sorted, comma-separated names of null required columns, or an empty string."""
    return matching_condition_names(
        {name: isnull(name) for name in sorted(REQUIRED_COLUMNS)}
    )


def expected_total() -> Column:
    return col("unit_price") * col("product_quantity")


def has_wrong_total() -> Column:
    """Check whether the total differs from unit price times quantity, with no tolerance.

    Evaluates to null if any input is null, so those rows are not flagged.
    """
    return expected_total() != col("total_price")


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in input order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def row_hash(columns: Sequence[str]) -> Column:
    """Hash the given columns together with their null flags.

    xxhash64 skips nulls, so without the flags a value could move to a null column without
    changing the hash.
    """
    return xxhash64(*columns, *map(isnull, columns))


def checksum_agg(columns: Sequence[str]) -> Column:
    """Return an order-independent checksum aggregate, sensitive to row values and duplicates."""
    hash_sum = F.sum(row_hash(columns).cast("decimal(20)"))
    return pmod(hash_sum, lit(2**63 - 1)).cast("bigint").alias("digest")
