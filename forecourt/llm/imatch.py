"""I-Match document fingerprints with randomised lexicons.

Very common terms are uninformative and very rare ones are often noise, so the lexicon keeps
only mid-IDF terms. A document's signature is the hash of its sorted, distinct lexicon terms.
A single changed term alters that hash, so random subsets of the lexicon are hashed too, each
unaffected by changes outside it. The subsets repeatedly halve in size, so the fraction of
matching hashes falls gradually with the number of edits, regardless of document length.

A large duplicate cluster makes all of its terms common, leaving its members almost no mid-IDF
terms. Texts made up mostly of common terms therefore use them as a secondary lexicon for any
subset that would be empty. Their other hashes remain comparable with those of any text.

Implemented entirely with Spark SQL expressions.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from forecourt.frames import materialize
from forecourt.operators.joins import Lookup

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# The lexicon is halved ``HALVINGS`` times. The first ``SPLITS`` levels keep both halves, so
# changing fewer than ``2 ** SPLITS`` terms is guaranteed to leave one subset unchanged.
HALVINGS, SPLITS = 11, 4

_NO_TERMS = "-"


def _extract_terms(text: Column | str) -> Column:
    """Extract the distinct, lowercased alphanumeric tokens."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0))


def build_lexicon(
    documents: DataFrame,
    *,
    min_idf: float = math.log(20),
    max_idf: float = math.log(10_000),
    min_documents: int = 2,
) -> DataFrame:
    """Return each hashed ``term`` whose IDF, ``ln(documents / document frequency)``, is in range.

    Terms below ``min_idf`` are also included, flagged ``is_common``.
    All rows count, including null and duplicate texts. Regardless of corpus size, the lexicon
    is bounded by ``exp(max_idf)`` times the mean number of distinct terms per document.
    ``mostly_rare`` indicates whether the documents contain more rare terms than mid-IDF terms.
    """
    terms = documents.select(F.explode(_extract_terms("text")).alias("term"))
    doc_freqs = terms.groupBy(F.xxhash64("term").alias("term")).count()
    idf = F.log(documents.count() / F.col("count"))
    in_lexicon = (idf <= max_idf) & (F.col("count") >= min_documents)
    rare_excess = F.sum(
        F.when(~in_lexicon, F.col("count")).when(idf >= min_idf, -F.col("count"))
    )
    metrics = Observation()
    selected_terms = doc_freqs.observe(
        metrics, (F.zeroifnull(rare_excess) > 0).alias("mostly_rare")
    ).filter(in_lexicon)
    lexicon = materialize(
        selected_terms.select("term", (idf < min_idf).alias("is_common"))
    )
    return lexicon.withColumn(
        "mostly_rare", F.lit(lexicon.isEmpty() or metrics.get["mostly_rare"])
    )


def _sample_half_subsets(subsets: Column, bit: int, bit_value: int) -> Column:
    """Sample about half of each subset: the terms whose hash has ``bit_value`` at ``bit``."""
    return F.transform(
        subsets,
        lambda terms: F.filter(
            terms, lambda term: F.getbit(term, F.lit(bit)) == bit_value
        ),
    )


def _short_hash(terms: Column) -> Column:
    hashed = F.hex(F.shiftrightunsigned(F.xxhash64(terms), 32))
    return F.when(F.size(terms) > 0, hashed).otherwise(_NO_TERMS)


def _fall_back_to_common_terms(common: Column, terms: Column) -> Column:
    return F.when(F.size(terms) > 0, terms).otherwise(common)


def _with_fingerprint(df: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` that hashes each row's sorted ``terms`` in full, then per subset.

    Empty term sets fall back to the row's ``common`` terms, unless that column is null.
    """
    level = {
        "common": F.when(F.col("common").isNotNull(), F.array("common")),
        "terms": F.array("terms"),
    }
    subset_hashes = []
    for bit in range(HALVINGS):
        bit_values = range(2 if bit < SPLITS else 1)
        df = df.withColumns(
            {
                f"{name}_{bit}": F.concat(
                    *(_sample_half_subsets(subsets, bit, value) for value in bit_values)
                )
                for name, subsets in level.items()
            }
        )
        level = {name: F.col(f"{name}_{bit}") for name in level}
        with_fallback = F.zip_with(
            level["common"], level["terms"], _fall_back_to_common_terms
        )
        subset_hashes.append(
            F.transform(F.coalesce(with_fallback, level["terms"]), _short_hash)
        )
    terms = _fall_back_to_common_terms(F.col("common"), F.col("terms"))
    full_hash = F.when(F.size(terms) > 0, F.xxhash64(terms)).otherwise(
        F.col("once.text_hash")
    )
    return df.withColumn(
        "fingerprint", F.concat_ws(":", F.hex(full_hash), *subset_hashes)
    )


def _collect_lexicon_terms(
    texts: DataFrame, lexicon: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Collect sorted mid-IDF ``terms`` per key, plus ``common`` terms if they are the majority.

    Spark sorts every row it aggregates into an array, and a row is much larger than a term.
    Only the smaller group is therefore collected: the mid-IDF terms or, more often, the rare
    ones, which are then subtracted from the text's array. Common terms need no join, as there
    are at most ``exp(min_idf)`` times as many as there are terms in an average document.
    """
    all_common = lexicon.filter("is_common").agg(F.collect_list("term")).scalar()
    # Only a text's first row carries its arrays. Its join key is the text hash, to avoid skew.
    join_keys = F.array_prepend("others", F.col("once.text_hash")).alias("term")
    first_row_cols = [
        F.array(name).alias(name) for name in ("once", "common", "others", "lead")
    ]
    terms = (
        texts.withColumn("common", F.array_intersect("terms", all_common))
        .withColumn("others", F.array_except("terms", "common"))
        .withColumn("lead", F.size("common") - F.size("others"))
        .select(*keys, F.inline(F.arrays_zip(join_keys, *first_row_cols)))
    )

    subtract_rare = (
        "mostly_rare" in lexicon.columns
        and not lexicon.filter("NOT mostly_rare").isEmpty()
    )
    should_collect = F.isnull("is_common") if subtract_rare else ~F.col("is_common")
    collected = F.collect_set(F.when(should_collect, F.col("term")))
    common, non_common = (
        F.flatten(F.collect_set(name)) for name in ("common", "others")
    )
    mostly_common = F.sum("lead") > 0
    return (
        Lookup(lexicon)
        .attach_to(terms, ["term"])
        .filter(should_collect | F.col("once").isNotNull())
        .groupBy(*keys)
        .agg(
            F.sort_array(
                F.array_except(non_common, collected) if subtract_rare else collected
            ).alias("terms"),
            F.when(mostly_common, F.sort_array(F.array_distinct(common))).alias(
                "common"
            ),
            F.min("once").alias("once"),
        )
    )


def fingerprint_texts(
    documents: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return ``keys``, ``passthrough_cols`` and the ``fingerprint`` of each full ``text``.

    A fingerprint is a colon-separated list of hashes: one for the full lexicon, then one per
    subset, with a dash for an empty subset. If over half of a text's terms are common, hashes
    with no mid-IDF terms fall back to them. Any other text without mid-IDF terms is hashed
    verbatim, so it matches only exact duplicates. Null text is treated as empty. Returns one row
    per distinct value of ``keys``, including null; rows sharing a key count as one document.
    Input already partitioned by a subset of the keys isn't reshuffled.
    """
    text = F.coalesce("text", F.lit(""))
    key_aliases = [f"key_{index}" for index in range(len(keys))]
    metadata = F.struct(
        F.xxhash64(text).alias("text_hash"),
        F.struct(*passthrough_cols).alias("carried"),
    )
    aliased_keys = [F.col(key).alias(alias) for key, alias in zip(keys, key_aliases)]
    term_hashes = F.transform(_extract_terms(text), lambda term: F.xxhash64(term))
    texts = documents.select(
        *aliased_keys, metadata.alias("once"), term_hashes.alias("terms")
    )
    doc_terms = _collect_lexicon_terms(texts, lexicon, key_aliases)
    output_keys = [F.col(alias).alias(key) for key, alias in zip(keys, key_aliases)]
    return _with_fingerprint(doc_terms).select(
        *output_keys, "once.carried.*", "fingerprint"
    )


def fingerprint_similarity(left_col: Column | str, right_col: Column | str) -> Column:
    """Return the fraction of matching hashes, ignoring subsets empty in both fingerprints."""
    left_hashes = F.split(left_col, ":")
    right_hashes = F.split(right_col, ":")

    def count_where(condition: Callable[[Column, Column], Column]) -> Column:
        return F.size(
            F.array_remove(F.zip_with(left_hashes, right_hashes, condition), False)
        )

    n_matches = count_where(lambda left, right: (left != _NO_TERMS) & (left == right))
    return n_matches / count_where(
        lambda left, right: (left != _NO_TERMS) | (right != _NO_TERMS)
    )
