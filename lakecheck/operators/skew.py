"""Flag repeats within groups of any size.

A group key may hold a large share of all rows (one fleet customer, one null key).  These
helpers never route a whole group through one task: work is split by a salt derived from the
row content and only bounded partial results are brought together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SALT = "__lc_salt"
_RN = "__lc_rn"


def mark_repeats(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    flag_name: str,
    buckets: int = 32,
) -> DataFrame:
    """Add ``flag_name``: false for exactly one row per group of equal ``keys``, true for the rest.

    Nulls in the keys compare equal.  The false row is the first by ``order`` (ties between
    exact copies are broken by their sub-group).  Phase one numbers rows inside
    ``(keys, salt)`` sub-groups, the salt spreading the rows of a group (exact copies
    included) over ``buckets`` tasks.  Phase two re-partitions by ``(keys, -1)`` for the
    sub-group heads and by ``(keys, salt)`` for every other row: the heads of a group (at most
    ``buckets`` rows) meet in one partition where the first of them is kept, and no partition
    ever holds more than one sub-group's rows or one group's heads.  The salt comes from each
    row's position in its input partition, which a recomputed task reproduces.
    """
    salted = df.withColumn(_SALT, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(buckets)))
    w1 = Window.partitionBy(*keys, _SALT).orderBy(*order)
    numbered = salted.withColumn(_RN, F.row_number().over(w1))
    head_group = F.when(F.col(_RN) == 1, F.lit(-1)).otherwise(F.col(_SALT))
    w2 = Window.partitionBy(*keys, head_group).orderBy(*order, F.col(_SALT))
    flagged = numbered.withColumn(flag_name, (F.col(_RN) > 1) | (F.row_number().over(w2) > 1))
    return flagged.drop(_SALT, _RN)
