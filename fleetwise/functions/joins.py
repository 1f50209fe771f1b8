"""Join helpers.

``bounded_broadcast`` broadcasts a side only after counting its rows. A large
side is left to a shuffle join (with adaptive execution splitting skewed
partitions).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.functions.stored import stored

# Row bound for broadcasting a side we cannot size from the schema alone.
# Reference tables (documents, rules) stay far below it at any fleet size;
# aircraft usually do; components and events never should.
BROADCAST_MAX_ROWS = 2_000_000


# And a bound on rows times columns, as wide rows take more memory.
BROADCAST_MAX_VALUES = 16_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` is small enough to broadcast, by its rows as they are now.

    The count is added up per partition; for a stored table it only reads file
    footers."""
    rows = df.count()
    return rows <= max_rows and rows * len(df.columns) <= BROADCAST_MAX_VALUES


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df``."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def narrowed(
    big: DataFrame, few: DataFrame, on: list[str], null_safe: bool = False, proven_small: bool = False
) -> DataFrame:
    """Rows of ``big`` whose ``on`` values occur in the small frame ``few``.

    Used before an anti or semi join against a large table when the other
    side is small (a micro-batch, one request): Spark can only broadcast the
    right side of those joins, so the large table would be shuffled whole.
    Broadcasting the small side's keys instead turns that into a scan of the
    large table with a hash probe. When ``few`` proves larger than the
    broadcast bound, ``big`` is returned unchanged. ``proven_small``: the
    caller has already shown that ``few`` has at most ``BROADCAST_MAX_ROWS``
    distinct keys, so no count is needed.
    """
    keys = few.select(*on).dropDuplicates()
    if not proven_small and not fits_broadcast(keys):
        return big
    if null_safe:
        k = keys.select(*[F.col(c).alias(f"_k_{c}") for c in on])
        cond = [big[c].eqNullSafe(k[f"_k_{c}"]) for c in on]
        return big.join(F.broadcast(k), cond, "left_semi")
    return big.join(F.broadcast(keys), on, "left_semi")


# A join key holding more rows than this is joined by broadcast of the other
# side's matching rows instead of through a shuffle partition of its own.
HOT_KEY_ROWS = 1_000_000


def skew_aware_join(
    big: DataFrame, other: DataFrame, on: list[str], hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Inner equi-join of ``big`` with ``other`` on ``on``, safe when a few
    keys hold a large share of ``big`` (say a third of it).

    Keys with more than ``hot_rows`` rows are found with a partial
    aggregation; there are at most ``rows / hot_rows`` of them. Their rows
    join a broadcast of ``other``'s matching rows, so a hot key never lands
    on one shuffle partition; the other rows take an ordinary shuffle join.
    If the hot keys' rows of ``other`` exceed the broadcast bound, the plain
    join is used and adaptive execution's skew splitting takes over.
    """
    counts = big.groupBy(*on).agg(F.count(F.lit(1)).alias("_n"))
    # Few rows, read three times below: written once instead of recounting ``big``.
    hot = stored(counts.where(F.col("_n") > hot_rows).select(*on))
    if not fits_broadcast(hot):
        return big.join(other, on)
    hot = F.broadcast(hot)
    hot_other = other.join(hot, on, "left_semi")
    if not fits_broadcast(hot_other):
        return big.join(other, on)
    hot_part = big.join(hot, on, "left_semi").join(F.broadcast(hot_other), on)
    cold_part = big.join(hot, on, "left_anti").join(other, on)
    return hot_part.unionByName(cold_part)
