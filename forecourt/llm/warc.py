"""Read and write pages as dictionary-compressed WARC archives.

Each record is a separate Zstandard frame, so it can be fetched by offset. Small frames
compress poorly, so they share a dictionary, which is stored in the first frame of every file.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from forecourt.frames import create_local_df, materialize
from forecourt.llm import warc_format
from forecourt.llm.batches import map_partitions, iter_rows
from forecourt.llm.warc_format import Capture
from forecourt.operators.joins import join_summary
from forecourt.sources.storage import Folder

SUFFIX = ".warc.zst"

_SUCCESS_MARKER = "_SUCCESS"
_RECORDS_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
    "payload_digest string, payload binary, file string, frame_offset bigint, frame_bytes bigint"
)


def _find_revisits(digests_df: DataFrame, min_bytes: int) -> DataFrame:
    """Map each page with a duplicate payload to the page with the smallest id for that payload."""
    eligible_df = digests_df.filter(
        (F.col("size") >= min_bytes) & F.col("page_id").isNotNull()
    )
    page_ref = F.struct(
        F.col("page_id").alias("refers_to"), F.col("url").alias("refers_to_url")
    )
    by_digest_df = eligible_df.groupBy("digest").agg(
        F.min(page_ref).alias("first"), F.count("*").alias("n")
    )
    return (
        join_summary(eligible_df, by_digest_df.filter("n > 1"), ["digest"])
        .filter(F.col("page_id") > F.col("first.refers_to"))
        .select("page_id", "digest", "first.*")
        .distinct()
    )


def _sample_pages(
    payloads_df: DataFrame, digests_df: DataFrame, max_records: int, max_bytes: int
) -> list[Row]:
    """Sample whole pages in hash order, skipping any that would take the total over ``max_bytes``.

    Pages are selected using size metadata, so no payload beyond the budget is collected.
    """
    sample_hash = F.xxhash64("page_id", "url")
    sample_modulus = max(digests_df.count() // max_records, 1)
    join_keys = ["draw", "digest"]

    def sample_by_hash(df: DataFrame) -> DataFrame:
        return df.filter(sample_hash % sample_modulus == 0).withColumn(
            "draw", sample_hash
        )

    candidates_df = (
        sample_by_hash(digests_df)
        .select(*join_keys, "size")
        .distinct()
        .orderBy(*join_keys)
    )
    selected_keys = []
    for *key, size in candidates_df.take(max_records):
        if size <= max_bytes:
            max_bytes -= size
            selected_keys.append(key)
    selected_df = F.broadcast(
        create_local_df(
            payloads_df.sparkSession, selected_keys, "draw bigint, digest binary"
        )
    )
    sampled_df = (
        sample_by_hash(payloads_df)
        .join(selected_df, join_keys, "left_semi")
        .select("page_id", "url", "payload")
    )
    return sampled_df.distinct().orderBy(sample_hash, "payload").take(max_records)


def _write_atomically(uri: str, name: str, content: bytes) -> None:
    """Write a file atomically. Task retries are idempotent: same file name, same bytes."""
    filesystem, path = FileSystem.from_uri(quote(uri, "/:@"))
    filesystem.create_dir(path)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, f"{path}/{name}")


def _iter_file_contents(
    frames: Iterable[bytes], header: bytes, file_bytes: int
) -> Iterator[bytearray]:
    content = bytearray(header)
    for frame in frames:
        content += frame
        if len(content) >= file_bytes:
            yield content
            content = bytearray(header)
    if len(content) > len(header):
        yield content


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 0,
    sample_records: int = 1000,
    total_sample_bytes: int = 32 << 20,
    dictionary_bytes: int = 110 << 10,
    level: int = 3,
    file_bytes: int = 16 << 20,
) -> int:
    """Write one WARC record per row to a new shared ``folder`` and return the number of files.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest
    ``page_id`` gets a response record and the others get revisit records. The dictionary is
    trained on at most ``sample_records`` whole records with up to ``total_sample_bytes`` of
    payload. If the sample is too small, files are written without a dictionary.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and a row with a null
    id is always a response. Duplicate rows produce duplicate records, and empty input produces no
    archives. ``folder`` must be on a file system that both Spark and PyArrow can access.
    """
    spark = pages.sparkSession
    target = Folder(spark, folder)
    if target.has("") and target.names():
        raise FileExistsError(f"{folder} is not empty")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads_df = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"digest": F.unhex(F.sha2("payload", 256)), "size": F.length("payload")}
    )
    digests_df = materialize(payloads_df.drop("payload"))

    def serialize_rows(rows: Iterable[tuple]) -> Iterator[bytes]:
        return (warc_format.serialize(Capture(*row), captured_at) for row in rows)

    samples = list(
        serialize_rows(
            _sample_pages(payloads_df, digests_df, sample_records, total_sample_bytes)
        )
    )
    dictionary = warc_format.train_dictionary(samples, dictionary_bytes)
    header = warc_format.build_file_header(dictionary)
    uri = target.uri()

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str]]:
        frames = map(
            warc_format.create_compressor(dictionary, level).compress,
            serialize_rows(iter_rows(batches)),
        )
        for file_index, content in enumerate(
            _iter_file_contents(frames, header, file_bytes)
        ):
            name = (
                f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}{SUFFIX}"
            )
            _write_atomically(uri, name, content)
            yield (name,)

    join_keys = ["page_id", "digest"]
    with_revisits_df = payloads_df.join(
        _find_revisits(digests_df, min_revisit_bytes), join_keys, "left"
    )
    # Sort so that every task attempt writes identical files.
    captures_df = with_revisits_df.sortWithinPartitions(*join_keys, "url").select(
        *Capture._fields
    )
    file_count = map_partitions(captures_df, write_partition, "name string").count()
    target.create_text(_SUCCESS_MARKER, "")
    return file_count


def read_archives(
    spark: SparkSession, folder: str, *, payloads: bool = True
) -> DataFrame:
    """Read ``write_archives`` output as one row per record, including its file and frame offset.

    Every payload is verified against its digest; a corrupt or incomplete archive raises an error.
    ``payload`` is null for revisit records, and for all records when ``payloads`` is false.
    """
    if not Folder(spark, folder).has(_SUCCESS_MARKER):
        raise FileNotFoundError(f"{folder} holds no finished archives")

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for offset, length, raw_record in warc_format.iter_frames(
                    memoryview(content.as_buffer())
                ):
                    *metadata, payload = warc_format.parse(raw_record)
                    yield *metadata, payload if payloads else None, path, offset, length

    files_df = spark.read.load(folder, "binaryFile", pathGlobFilter=f"*{SUFFIX}")
    return map_partitions(
        files_df.select("path", "content"),
        read_partition,
        _RECORDS_SCHEMA,
        rows_per_batch=256,
    )
