import base64
import hashlib
import struct
from pathlib import Path

import pytest
import zstandard

from forecourt.frames import create_local_df
from forecourt.llm import warc_format
from forecourt.llm.jobs import read_corpus, warc_round_trip
from forecourt.llm.warc import read_archives, write_archives
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PAGE_SCHEMA,
    passage,
    with_conflicting_columns,
)
from tests.support import at, index_by_key, collect_rows, read_stored_table


def expected_records(pages):
    first_id_by_payload, records = {}, {}
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        response_id = first_id_by_payload.setdefault(payload, page_id)
        records[page_id] = {
            "page_id": page_id,
            "payload_bytes": len(payload),
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "record_type": "response" if response_id == page_id else "revisit",
            "refers_to": None if response_id == page_id else response_id,
        }
    return records


def test_round_trip_preserves_pages(spark, small):
    pages = [
        tuple(row.values())
        for row in collect_rows(read_stored_table("sf0.001", "pages"))
    ]
    assert index_by_key(warc_round_trip(spark, small), "page_id") == expected_records(
        pages
    )


def test_records_decompress_independently_with_archive_dictionary(spark, medium, out):
    num_files = write_archives(
        read_corpus(spark, medium, "pages"), out, at(), file_bytes=50_000
    )
    records = collect_rows(read_archives(spark, out))
    assert num_files == len(list(Path(out).glob("*.warc.zst"))) > 4
    bytes_without_dictionary = 0
    for row in records:
        archive = Path(row["file"].removeprefix("file:")).read_bytes()
        magic, size = struct.unpack_from("<II", archive)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + size])
        )
        frame = archive[row["frame_offset"] :][: row["frame_bytes"]]
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert magic == 0x184D2A5D
        assert zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id()
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            row["payload"] + b"\r\n\r\n"
        )
        bytes_without_dictionary += len(zstandard.compress(record))
    assert sum(row["frame_bytes"] for row in records) < 0.8 * bytes_without_dictionary


@pytest.fixture
def trained_on(monkeypatch):
    """Capture the payloads used to train compression dictionaries during the test."""

    def train_dictionary_spy(records, max_bytes):
        payloads.extend(parse(record)[-1].decode() for record in records)
        return original_train(records, max_bytes)

    payloads = []
    parse = warc_format.parse
    original_train = warc_format.train_dictionary
    monkeypatch.setattr(warc_format, "train_dictionary", train_dictionary_spy)
    return payloads


def test_dictionary_training_does_not_truncate_long_pages(spark, out, trained_on):
    bodies = [
        f"{passage(f'page{n}', 2000)} {passage('footer', 200)}" for n in range(20)
    ]
    pages = create_local_df(
        spark, [(n, "u", html) for n, html in enumerate(bodies)], PAGE_SCHEMA
    )
    write_archives(pages, out, at())
    assert set(trained_on) == set(bodies)


def test_training_sample_fills_byte_budget_with_whole_pages(spark, out, trained_on):
    bodies = ["x" * 60_000, *(letter * 10_000 for letter in "abcdefgh")]
    pages = create_local_df(
        spark, [(n, "u", html) for n, html in enumerate(bodies)] * 3, PAGE_SCHEMA
    )
    write_archives(pages, out, at(), total_sample_bytes=55_000)
    assert list(map(len, trained_on)) == [10_000] * 5
    assert read_archives(spark, out).count() == 27


def test_handles_edge_case_rows(spark, tmp_path):
    # The injected WARC record and header lines are synthetic test data.
    bodies = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"]
    pages = [
        (n, f"http://example.com/{n} é\r\nPage-ID: 99", html)
        for n, html in enumerate(bodies)
    ]
    pages.append((-5, None, "one"))
    pages_df = create_local_df(
        spark, [*pages, pages[6], (None, "", "one")], PAGE_SCHEMA
    )
    output_dir = f"file://{tmp_path}/with space"
    write_archives(
        with_conflicting_columns(pages_df, ["payload", "digest", "refers_to"]),
        output_dir,
        at(),
    )
    actual = collect_rows(read_archives(spark, output_dir))
    expected = expected_records(pages)
    expected[None] = expected[-5] | {"page_id": None}
    assert len(actual) == len(pages) + 2
    assert all(expected[row["page_id"]].items() <= row.items() for row in actual)
    urls = {row["page_id"]: row["url"] for row in actual}
    assert urls[-5] == "about:blank"
    assert urls[1] == "http://example.com/1%20%C3%A9%0D%0APage-ID:%2099"


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, out):
    pages = create_local_df(
        spark, [(n, "u", html) for n, html in enumerate(["ab", "abc"] * 2)], PAGE_SCHEMA
    )
    write_archives(pages, out, at(), min_revisit_bytes=3)
    actual = index_by_key(read_archives(spark, out), "page_id", "refers_to")
    assert actual == {0: None, 1: None, 2: None, 3: 1}


def test_empty_input_commits_output_that_cannot_be_overwritten(spark, out):
    with pytest.raises(FileNotFoundError):
        read_archives(spark, out)
    assert write_archives(create_local_df(spark, [], PAGE_SCHEMA), out, at()) == 0
    assert read_archives(spark, out).count() == 0
    with pytest.raises(FileExistsError):
        write_archives(create_local_df(spark, [], PAGE_SCHEMA), out, at())


def test_detects_corrupted_payloads_and_truncated_frames():
    record = warc_format.serialize(warc_format.Capture(1, "u", b"<p>text</p>"), at())
    # Both corruption cases are synthetic.
    with pytest.raises(ValueError, match="damaged"):
        warc_format.parse(record.replace(b"<p>text", b"<p>test"))
    with pytest.raises(ValueError, match="ends within"):
        list(warc_format.iter_frames(memoryview(zstandard.compress(record)[:-5])))
