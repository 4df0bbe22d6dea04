"""Deterministic train/test splits and cross-validation fold assignment."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.clock import floor_div
from forecourt.functions.columns import ColumnLike

NUM_FOLDS = 5
TEST_FRACTION = 0.2
_HASH_BUCKETS = 1_000_000


def hashed_fold(
    keys: Sequence[str],
    seed: int,
    test_share: float = TEST_FRACTION,
    folds: int = NUM_FOLDS,
) -> Column:
    """Assign training rows to folds by key hash, returning null for test rows.

    The assignment depends only on the key and seed, so it is stable as rows are added or removed.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(_HASH_BUCKETS))
    return F.when(bucket >= int(test_share * _HASH_BUCKETS), bucket % folds).cast("int")


def key_fold(key: str, folds: int = NUM_FOLDS) -> Column:
    """Assign rows to folds by integer key modulo ``folds``, with no test set."""
    return F.pmod(key, F.lit(folds)).cast("int")


def fixed_holdout_fold(key: str, folds: int = NUM_FOLDS) -> Column:
    """Hold out every fifth key (null fold) and assign the rest to folds in blocks of four."""
    key_col = F.col(key)
    return F.when(key_col % 5 != 0, F.pmod(floor_div(key_col, 5), F.lit(folds))).cast(
        "int"
    )


def split_name(fold: ColumnLike) -> Column:
    """Return 'test' if the fold is null, otherwise 'train'."""
    return F.when(F.isnull(fold), "test").otherwise("train")
