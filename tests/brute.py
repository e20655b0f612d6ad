"""Plain-Python versions of the line and routing rules, for checking the Spark jobs."""

from __future__ import annotations

import re

import pyarrow.parquet as pq

LINE_END = re.compile(r"\r\n|\r|\n")
LINE_END_BYTES = re.compile(rb"\r\n|\r|\n")
BOM = b"\xef\xbb\xbf"


def strip_bom(content: bytes) -> bytes:
    return content[3:] if content.startswith(BOM) else content


def file_lines(content: bytes) -> list[str] | None:
    """Lines of a file, or None when it is not valid UTF-8."""
    body = strip_bom(content)
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return None
    parts = LINE_END.split(text)
    if parts and parts[-1] == "":
        parts = parts[:-1]
    return parts


def line_count(content: bytes) -> int:
    body = strip_bom(content)
    ends = len(LINE_END_BYTES.findall(body))
    return ends + (1 if body and body[-1:] not in (b"\n", b"\r") else 0)


def table(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def murmur2(data: bytes) -> int:
    m = 0x5BD1E995
    h = (0x9747B28C ^ len(data)) & 0xFFFFFFFF
    blocks = len(data) // 4
    for i in range(blocks):
        k = int.from_bytes(data[4 * i : 4 * i + 4], "little")
        k = (k * m) & 0xFFFFFFFF
        k ^= k >> 24
        k = (k * m) & 0xFFFFFFFF
        h = ((h * m) & 0xFFFFFFFF) ^ k
    rest, at = len(data) % 4, blocks * 4
    if rest == 3:
        h ^= data[at + 2] << 16
    if rest >= 2:
        h ^= data[at + 1] << 8
    if rest >= 1:
        h ^= data[at]
        h = (h * m) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * m) & 0xFFFFFFFF
    h ^= h >> 15
    return h & 0x7FFFFFFF
