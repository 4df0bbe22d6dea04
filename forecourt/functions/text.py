"""Column name sanitization and strict parsing of numeric strings."""

import re
import string
from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnLike, column
from forecourt.functions.numeric import finite

_SEPARATORS = "[^A-Za-z0-9]+"
# Capture groups: integer digits, fractional digits, exponent.
_DECIMAL = r"\A[+-]?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?\z"
_TRAILING_ZEROS = r"(?<!0)0++\z"
_SHORT_INTEGER = r"\A[+-]?[0-9]{1,18}\z"


def safe_name(text: ColumnLike) -> Column:
    """Normalize text to lowercase ASCII alphanumeric words joined by single underscores."""
    sanitized = F.btrim(F.regexp_replace(text, _SEPARATORS, "_"), F.lit("_"))
    return F.translate(sanitized, string.ascii_uppercase, string.ascii_lowercase)


def add_occurrence_suffix(name: ColumnLike, occurrence: ColumnLike) -> Column:
    """Suffix duplicate names as ``name__2``, ``name__3``, etc., leaving the first unchanged."""
    ordinal = column(occurrence)
    return F.when(ordinal > 1, F.concat_ws("__", name, ordinal)).otherwise(column(name))


def sanitize_names(names: Iterable[str]) -> list[str]:
    """Sanitize schema field names by the rules of ``safe_name`` and ``add_occurrence_suffix``."""
    counts: Counter[str] = Counter()
    result = []
    for name in names:
        sanitized = re.sub(_SEPARATORS, "_", name).strip("_").lower()
        counts[sanitized] += 1
        result.append(
            sanitized if counts[sanitized] == 1 else f"{sanitized}__{counts[sanitized]}"
        )
    return result


def parse_double(text: ColumnLike) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would accept '1d' or '0x1p3'."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_DECIMAL), finite(trimmed.try_cast("double")))


def parse_whole(text: ColumnLike) -> Column:
    """Parse a decimal string that is an exact 64-bit integer, such as '2019.0', or return null."""
    trimmed = F.trim(text)
    int_part, frac_part, exponent = (
        F.regexp_extract(trimmed, _DECIMAL, group) for group in (1, 2, 3)
    )
    num_digits = F.length(
        F.regexp_replace(F.concat(int_part, frac_part), _TRAILING_ZEROS, "")
    )
    decimal_pos = F.length(int_part) + F.when(exponent == "", 0.0).otherwise(
        exponent.cast("double")
    )
    return (
        F.when(trimmed.rlike(_SHORT_INTEGER), trimmed.cast("bigint"))
        .when(~trimmed.rlike(_DECIMAL), None)
        .when(num_digits == 0, 0)
        .when(
            num_digits <= decimal_pos,
            trimmed.try_cast("decimal(38,0)").try_cast("bigint"),
        )
    )


def parse_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Parse the string columns declared as 'bigint' or 'double'.

    Columns of the same type are parsed as one array. Repeating the parser per column makes
    Spark generate a method too large for the JVM to compile, which is several times slower.
    """
    for dtype, parse in (("bigint", parse_whole), ("double", parse_double)):
        names = [name for name in column_types if column_types[name] == dtype]
        if names:
            parsed_cols = {name: F.col("_numbers")[i] for i, name in enumerate(names)}
            parsed_df = df.withColumn("_numbers", F.transform(F.array(*names), parse))
            df = parsed_df.withColumns(parsed_cols).drop("_numbers")
    return df
