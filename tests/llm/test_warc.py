import gzip
import hashlib

import pytest

from loadbay.llm import queries, sql, warc


def test_coalesces_nearby_byte_ranges_into_one_read():
    byte_ranges = [
        (0, 10),
        (10, 10),
        (25, 5),
        (25, 5),
        (40, 30),
        (70, 30),
        (100, 99),
        (100, 99),
    ]
    entries = [{"offset": offset, "length": length} for offset, length in byte_ranges]
    reads = warc.coalesce_ranges(entries, gap_bytes=5, read_bytes=50)
    actual = [
        (start, end, len(covered_entries)) for start, end, covered_entries in reads
    ]
    assert actual == [(0, 30, 4), (40, 70, 1), (70, 100, 1), (100, 199, 2)]
