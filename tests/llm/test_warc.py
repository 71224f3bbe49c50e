import gzip
import hashlib
import random
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import queries
from barloom.llm.warc import (
    ArchiveSettings,
    read_archives,
    resolve_revisits,
    write_archives,
)
from barloom.llm.warc_format import (
    decode_chunks,
    encode_record,
    encode_response,
    encode_segments,
    parse_records,
)
from barloom.session import create_local_df
from tests.llm.samples import as_multiset, random_text, stored

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic payload that mimics a WARC record boundary.
WARC_LIKE_PAYLOAD = "0\r\n\r\n\r\n\r\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0é"


def make_segments(record_id, block, segment_bytes=40):
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": record_id,
    }
    return list(
        encode_segments(
            headers | {"Content-Type": "application/http"}, block, segment_bytes
        )
    )


@pytest.mark.parametrize(
    ("body", "wanted"),
    [
        (
            b"4;name=x\r\nab\r\n\r\nA\r\n0123456789\r\n0\r\nTrailer: 1\r\n\r\n",
            b"ab\r\n0123456789",
        ),
        (b"1\na\n0\n\n", b"a"),
        (b"0\r\n\r\n", b""),
        (b"2\r\nab\r\n", None),
        (b"1\r\nab\r\n0\r\n\r\n", None),
        (b"ffffffffffffffffffff\r\nab", None),
    ],
)
def test_decodes_chunked_transfer_encoding(body, wanted):
    assert decode_chunks(body) == wanted


@settings(deadline=None, database=None)
@given(
    st.lists(st.binary(max_size=30) | st.just(WARC_LIKE_PAYLOAD.encode()), max_size=5),
    st.integers(1, 60),
)
def test_record_parsing_is_independent_of_chunk_size(blocks, size):
    stream = b"noise" + b"".join(
        encode_record({"WARC-Type": "resource"}, block) for block in blocks
    )
    chunks = (stream[start : start + size] for start in range(0, len(stream), size))
    assert [block for _, block in parse_records(chunks)] == blocks


def test_round_trip_of_edge_case_rows(spark, tmp_path, either_size):
    duplicate_html = "x" * 100
    long_html = random_text(1, 100_000) + WARC_LIKE_PAYLOAD
    responses = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", WARC_LIKE_PAYLOAD),
        (3, "u", "y" * 99),
        (4, "u", "y" * 99),
    ]
    responses += [(5, "a", long_html), (6, "u", duplicate_html)]
    revisits = [
        (5, "a", long_html),
        (None, "u", duplicate_html),
        *((10 + i, "u", duplicate_html) for i in range(50)),
    ]
    pages_df = create_local_df(spark, responses + revisits, PAGE_SCHEMA).selectExpr(
        "*", "1 AS digest", "2 AS payload"
    )
    write_archives(
        pages_df,
        str(tmp_path / "out"),
        ArchiveSettings(segment_bytes=1000, chunk_bytes=77),
    )

    records = resolve_revisits(
        read_archives(spark, str(tmp_path / "out")), ["page_id", "payload"]
    ).collect()
    actual = [
        (
            r.page_id,
            r.url,
            r.record_type,
            (r.original or r).page_id,
            (r.original or r).payload,
        )
        for r in records
    ]
    expected = [
        (page_id, url, "response", page_id, (html or "").encode())
        for page_id, url, html in responses
    ]
    expected += [
        (page_id, url, "revisit", 5 if html is long_html else 6, html.encode())
        for page_id, url, html in revisits
    ]
    assert as_multiset(actual) == as_multiset(expected)
    assert len({record.record_id for record in records}) == len(records)
    assert max(record.n_segments for record in records) > 600


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    pages_df = create_local_df(
        spark, [(1, "http://a.example/\r\nForged: 1", "<p>"), (2, "b", "")], PAGE_SCHEMA
    ).coalesce(1)
    write_archives(pages_df, str(tmp_path / "out"))
    (content,) = (path.read_bytes() for path in (tmp_path / "out").glob("*.warc.gz"))
    assert gzip.decompress(content).count(b"WARC/1.1") == 2
    first_member = zlib.decompressobj(31).decompress(content)
    assert (
        first_member.endswith(b"3\r\n<p>\r\n0\r\n\r\n\r\n\r\n")
        and b"/%0D%0AForged: 1\r\n" in first_member
    )


def test_reassembles_segments_across_files_and_flags_corrupt_records(spark, tmp_path):
    payload = random.Random(1).randbytes(300)
    block = encode_response(payload, 64)
    # All but the first record are deliberately corrupted below.
    valid, missing_middle, missing_last, wrong_length = (
        make_segments(name, block) for name in ("good", "gap", "tail", "wrong")
    )
    records = [
        *valid,
        *[valid[2]] * 500,
        *missing_middle[:2],
        *missing_middle[3:],
        *missing_last[:-1],
        *wrong_length[:-1],
    ]
    records += [
        wrong_length[-1].replace(b"Total-Length: ", b"Total-Length: 1"),
        *make_segments("chunks", block[:-9], 10_000),
    ]
    random.Random(2).shuffle(records)
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records[::2])))
    (tmp_path / "b.warc").write_bytes(
        b"".join(records[1::2]) + make_segments("cut", block, 10_000)[0][:-50]
    )
    assert as_multiset(
        read_archives(spark, str(tmp_path)).select("url", "problem", "payload")
    ) == as_multiset(
        [
            ("good", None, payload),
            ("gap", "missing_segment", None),
            ("tail", "missing_segment", None),
            ("wrong", "length_mismatch", None),
            ("chunks", "bad_chunks", None),
            ("cut", "truncated", None),
        ]
    )


def test_empty_table(spark, tmp_path):
    write_archives(create_local_df(spark, [], PAGE_SCHEMA), str(tmp_path / "out"))
    assert (
        resolve_revisits(read_archives(spark, str(tmp_path / "out")), ["url"]).collect()
        == []
    )


def test_report_lists_size_and_digest_of_every_payload(spark, data_dir):
    payloads = [
        (page_id, html.encode())
        for page_id, html in stored(data_dir, "pages", "page_id", "html")
    ]
    expected = [
        (page_id, len(payload), hashlib.sha256(payload).hexdigest())
        for page_id, payload in payloads
    ]
    assert as_multiset(
        queries.archived_pages(spark, data_dir).drop("record_type", "refers_to")
    ) == as_multiset(expected)
