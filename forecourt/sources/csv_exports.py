"""Read CSV exports whose headers differ from file to file.

Spark's CSV reader assumes one column order for all files and doesn't expose line numbers.
Exports are therefore read as lines, each with the ``layout`` of its file: the header's column
count and the position of each declared field. All parsing is done by Spark expressions.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.frames import create_local_df, materialize, ensure_min_partitions
from forecourt.functions.columns import (
    ColumnLike,
    column,
    count_true,
    first_match,
    labels,
    alias_columns,
)
from forecourt.functions.text import parse_columns, safe_name, add_occurrence_suffix
from forecourt.operators.joins import Lookup
from forecourt.session import clone_session
from forecourt.sources.catalog import build_stream_reader
from forecourt.sources.storage import Folder

ColumnTypes = Mapping[str, str]

# Matches a cell and its trailing comma. Commas inside quotes are part of the cell.
_CELL_PATTERN = r'((?:[^,"]++|"[^"]*+")*+),'
_QUOTED_PATTERN = r'(?s)\A"(.*)"\z'
_EXPORT_READ_OPTIONS = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}
_PATH_SEGMENT_PATTERN = "[^/]+"
_NUMBERED_FILE_PATTERN = r"\A(0|-?[1-9][0-9]*)\.csv\z"


def _strip_trailing_cr(line: ColumnLike) -> Column:
    text = column(line)
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _has_open_quote(line: Column) -> Column:
    return line.contains('"') & (F.regexp_count(line, F.lit('"')) % 2 == 1)


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.regexp_extract(cell, _QUOTED_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"') & cell.endswith('"'), unquoted).otherwise(cell)


def _split_csv_line(line: Column) -> Column:
    """Split a line into cells. An unclosed quote extends to the end of the line."""
    terminator = F.when(_has_open_quote(line), '",').otherwise(",")
    cells = F.transform(
        F.regexp_extract_all(F.concat(line, terminator), F.lit(_CELL_PATTERN)), _unquote
    )
    return F.when(line.contains('"'), cells).otherwise(F.split(line, ","))


def _with_layout(files_df: DataFrame, types: ColumnTypes) -> DataFrame:
    """Replace ``header`` with the file's ``column_names`` and ``layout``."""
    header, names = F.col("header"), F.col("names")

    def deduplicate_name(name: Column, i: Column) -> Column:
        seen = F.slice(names, 1, i + 1)
        return add_occurrence_suffix(
            name, F.size(seen) - F.size(F.array_remove(seen, name))
        )

    safe_names = F.when(
        header != "", F.transform(_split_csv_line(header), safe_name)
    ).otherwise(F.array())
    positions = {name: F.array_position(names, name).cast("int") for name in types}
    layout = F.struct(
        F.size(names).alias("width"),
        F.struct(*alias_columns(positions)).alias("position"),
    )
    return (
        files_df.withColumn("names", safe_names)
        .withColumns(
            {"column_names": F.transform(names, deduplicate_name), "layout": layout}
        )
        .drop("header", "names")
    )


def _missing_fields(types: ColumnTypes) -> Column:
    return labels({name: F.col(f"layout.position.{name}") == 0 for name in types})


def _has_required_fields(types: ColumnTypes) -> Column:
    return F.array_min(F.array(*(f"layout.position.{name}" for name in types))) > 0


def parse_archive_headers(archive_df: DataFrame, types: ColumnTypes) -> DataFrame:
    """Add ``column_names`` and ``layout`` to a DataFrame of ``file_id`` and ``csv_text``."""
    first_line = _strip_trailing_cr(F.substring_index("csv_text", "\n", 1))
    return _with_layout(archive_df.withColumn("header", first_line), types)


def _explode_lines(archive_df: DataFrame, types: ColumnTypes) -> DataFrame:
    """Explode archived files into lines, including headers. A null file yields one row."""
    lines = F.posexplode_outer(F.split("csv_text", "\n"))
    lines_df = (
        parse_archive_headers(ensure_min_partitions(archive_df), types)
        .select("*", lines)
        .drop("csv_text")
    )
    return lines_df.withColumns(
        {"line_no": F.col("pos") + 1, "line": _strip_trailing_cr("col")}
    )


def extract_archive_lines(archive_df: DataFrame, types: ColumnTypes) -> DataFrame:
    """Return the data lines of archived files. Lines stay in their file's partition for parsing."""
    lines_df = _explode_lines(archive_df, types).filter("line_no > 1")
    return lines_df.select("file_id", "layout", "line_no", "line")


def _tune_for_small_files(spark: SparkSession) -> SparkSession:
    """Clone the session with settings for small files, since most exports are tiny.

    By default Spark uses one listing task per file and reads only 32 files per task.
    """
    parallelism = spark.sparkContext.defaultParallelism
    small_file_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        "spark.sql.files.openCostInBytes": "4k",
    }
    return clone_session(spark, small_file_conf)


def _folder_depth(spark: SparkSession, folder: str) -> Column:
    return F.lit(
        len(re.findall(_PATH_SEGMENT_PATTERN, Folder(spark, folder).uri()))
    ).alias("folder_depth")


def _file_id() -> Column:
    """Return the number of a top-level ``<number>.csv``, otherwise a hash of the relative path."""
    segments = F.regexp_extract_all("file_path", F.lit(_PATH_SEGMENT_PATTERN), 0)
    relative_path = F.array_join(
        F.slice(segments, F.col("folder_depth") + 1, F.size(segments)), "/"
    )
    file_number = F.regexp_extract(relative_path, _NUMBERED_FILE_PATTERN, 1).try_cast(
        "bigint"
    )
    return F.coalesce(file_number, F.xxhash64(relative_path)).alias("file_id")


def list_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """List ``file_id`` and ``file_path`` for a folder's CSV files, including those a scan skips."""
    paths = (
        _tune_for_small_files(spark)
        .read.text(folder, **_EXPORT_READ_OPTIONS)
        .inputFiles()
    )
    files_df = create_local_df(spark, zip(paths), "file_path string")
    return files_df.select("*", _folder_depth(spark, folder)).select(
        _file_id(), "file_path"
    )


def stream_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw lines of CSV files arriving in a folder, with file path and block offset."""
    reader = build_stream_reader(_tune_for_small_files(spark), "value string")
    lines_df = reader.text(folder, lineSep="\n", **_EXPORT_READ_OPTIONS)
    depth = _folder_depth(spark, folder)
    return lines_df.select(
        "value", "_metadata.file_path", "_metadata.file_block_start", depth
    )


def index_lines(raw_df: DataFrame, types: ColumnTypes) -> tuple[DataFrame, DataFrame]:
    """Return the files and numbered data lines in a micro-batch from ``stream_csv_lines``.

    A large file is read in blocks by many tasks. Row ids are consecutive within a block, so a
    first pass finds each block's starting line number and the header of its file.
    """
    block_keys = ["file_path", "file_block_start"]
    indexed_df = raw_df.withColumn("row", F.monotonically_increasing_id())
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    lines_before = F.sum("lines").over(file_window) - F.col("lines")
    blocks_df = (
        indexed_df.groupBy(*block_keys, "folder_depth")
        .agg(
            F.count("*").alias("lines"), F.min(F.struct("row", "value")).alias("first")
        )
        .select(
            *block_keys,
            _file_id(),
            (lines_before + 1 - F.col("first.row")).alias("shift"),
            _strip_trailing_cr(F.first("first.value").over(file_window)).alias(
                "header"
            ),
        )
    )
    blocks_df = materialize(_with_layout(blocks_df, types).drop("column_names"))
    line_no = (F.col("row") + F.col("shift")).cast("int").alias("line_no")
    lines_df = Lookup(blocks_df).attach_to(indexed_df, block_keys)
    lines_df = lines_df.select(
        "file_id", "layout", line_no, _strip_trailing_cr("value").alias("line")
    )
    files_df = blocks_df.filter("file_block_start = 0").select(
        "file_id", "file_path", "layout"
    )
    return files_df, lines_df.filter("line_no > 1")


def _parse_fields(lines_df: DataFrame, types: ColumnTypes) -> DataFrame:
    line = F.col("line")
    error_conditions = {
        "unclosed_quote": _has_open_quote(line),
        "wrong_field_count": F.size("cells") != F.col("layout.width"),
    }
    raw_fields = {
        name: F.expr(f"nullif(get(cells, layout.position.{name} - 1), '')")
        for name in types
    }
    non_null_count = count_true(
        F.isnotnull(name) for name, dtype in types.items() if dtype != "string"
    )
    raw_fields_df = (
        lines_df.withColumn("cells", _split_csv_line(line))
        .withColumns(
            {
                "accepted": _has_required_fields(types),
                "problem": first_match(error_conditions),
                **raw_fields,
            }
        )
        .withColumn("filled_as_text", non_null_count)
    )
    return parse_columns(raw_fields_df, types).withColumn(
        "bad_numbers", F.col("filled_as_text") - non_null_count
    )


def parse_lines(lines_df: DataFrame, types: ColumnTypes) -> DataFrame:
    """Parse non-empty lines into typed columns.

    Besides the declared fields, each row has ``accepted`` (its file has all declared fields),
    ``problem`` (the parse error, or null) and ``bad_numbers`` (the count of cells cast to null).
    """
    parsed_df = _parse_fields(lines_df.filter("line != ''"), types)
    return parsed_df.select(
        "file_id", "line_no", "line", "accepted", "problem", *types, "bad_numbers"
    )


def select_valid_rows(parsed_df: DataFrame, types: ColumnTypes) -> DataFrame:
    """Return the well-formed rows of accepted files."""
    return parsed_df.filter("accepted AND problem IS NULL").select(
        "file_id", "line_no", *types
    )


def build_rejects(
    files_df: DataFrame, parsed_df: DataFrame, types: ColumnTypes
) -> DataFrame:
    """Return a row per rejected file and per malformed line of an accepted file, with the reason."""
    rejected_files_df = files_df.filter(~_has_required_fields(types)).select(
        "file_id",
        F.lit(1).alias("line_no"),
        F.lit("absent_fields").alias("reason"),
        F.array_join(_missing_fields(types), ",").alias("detail"),
    )
    malformed_lines_df = parsed_df.filter("accepted AND problem IS NOT NULL")
    return rejected_files_df.union(
        malformed_lines_df.select("file_id", "line_no", "problem", "line")
    )


def audit_archive(archive_df: DataFrame, types: ColumnTypes) -> DataFrame:
    """Report each archived file's column names, missing fields, and line and error counts."""
    is_data = F.expr("line_no > 1 AND line != ''")
    is_well_formed = F.isnull("problem")
    missing_fields = F.array_except(F.lit(list(types)), "column_names")
    return (
        _parse_fields(_explode_lines(archive_df, types), types)
        .groupBy("file_id", "column_names")
        .agg(
            missing_fields.alias("absent_fields"),
            (F.size(missing_fields) == 0).alias("accepted"),
            F.count_if(is_data).alias("data_lines"),
            F.count_if(is_data & ~is_well_formed).alias("malformed_lines"),
            F.sum(F.when(is_data & is_well_formed, F.col("bad_numbers"))).alias(
                "bad_numbers"
            ),
        )
        .fillna(0)
    )
