"""Gapless surrogate id generation without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id

from orderloom.storage.staging import Staging

# monotonically_increasing_id stores the row position in these low bits and the partition id above.
_POSITION_BITS = 33
_STORED_PARTITION_ID = -1


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    id_column: str,
    staging: Staging,
    *,
    after: DataFrame | None = None,
) -> DataFrame:
    """Add consecutive ids in sort order, starting after the maximum id in `after`, or at 1.

    Rows are range-sorted and staged with their position in each partition, which keeps positions
    stable across later failures and retries. Only one value per partition is collected, to compute
    the partition offsets. The ids are deterministic if `order_by` has no ties.
    """
    staged = staging.write(
        df.orderBy(*order_by).withColumn("_place", monotonically_increasing_id()),
        id_column,
    )
    partition_id = f"int(shiftright(_place, {_POSITION_BITS}))"
    position = f"(_place & {2**_POSITION_BITS - 1}) + 1"

    row_positions = staged.selectExpr(
        f"{partition_id} AS slice", f"{position} AS reach"
    )
    if after is not None:
        row_positions = row_positions.union(
            after.select(lit(_STORED_PARTITION_ID), id_column)
        )
    sizes = dict(row_positions.groupBy("slice").max("reach").collect())
    offsets = accumulate(
        sizes.get(n, 0) for n in range(_STORED_PARTITION_ID, max(sizes, default=0) + 1)
    )

    offset = f"array({', '.join(f'{n}L' for n in offsets)})[{partition_id}]"
    return staged.selectExpr(f"{offset} + {position} AS {id_column}", "*").drop(
        "_place"
    )
