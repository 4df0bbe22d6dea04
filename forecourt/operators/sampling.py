"""Deterministic fixed-size sampling, independent of row order and partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Oversample by this factor so that the prefilter rarely returns too few candidates.
SHORTLIST_FACTOR = 3


def sample_fixed_size(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Return up to ``size`` rows with the smallest seeded hashes of their unique ``key``.

    A plain top-N query would send ``size`` rows from every partition to one task. Hashes are
    uniform, so prefiltering on a hash threshold shrinks the input without changing the result.
    """
    key_hash = F.xxhash64(F.lit(seed), key)
    fraction = SHORTLIST_FACTOR * size / max(df.count(), 1)
    if fraction < 1:
        candidates = df.filter(key_hash < int((2 * fraction - 1) * 2**63))
        df = candidates if candidates.count() >= size else df
    return df.orderBy(key_hash, key).limit(size)
