"""Join the fact table to its dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from orderloom.model import DELIVERIES, FACTS, PAYMENTS, PRODUCTS
from orderloom.operators.key_profile import KeyProfile
from orderloom.operators.lookup import lookup
from orderloom.sources.tables import Tables
from orderloom.storage.warehouse import Snapshot


def join_dimensions(
    tables: Tables | Snapshot,
    *,
    delivery: Sequence[Column | str] = (),
    product: Sequence[Column | str] = (),
    payment: Sequence[Column | str] = (),
    how: str = "inner",
    facts: DataFrame | None = None,
) -> DataFrame:
    """Join the given dimension columns onto the fact table, or onto `facts` derived from it.

    Expressions are evaluated once per dimension row. Facts with no matching dimension row are
    dropped with how='inner' and get nulls with how='left'. The narrowest dimension is joined first,
    so the wide address columns are not carried through any later shuffle.
    """
    facts = tables.read(FACTS) if facts is None else facts
    dimension_columns = [
        (PAYMENTS, payment),
        (PRODUCTS, product),
        (DELIVERIES, delivery),
    ]
    requested = [
        (dimension, columns) for dimension, columns in dimension_columns if columns
    ]
    joined = facts
    profile = KeyProfile(facts, *([d.id_column] for d, _ in requested))
    for dimension, columns in requested:
        dimension_rows = tables.read(dimension).select(dimension.id_column, *columns)
        joined = lookup(
            joined, dimension_rows, [dimension.id_column], how, skew_like=profile
        )
    return joined
