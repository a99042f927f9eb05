"""Split ZIP archives and CSV files into blocks of records. Fields are parsed later, in Spark."""

import io
import lzma
import re
import zipfile
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate
from typing import IO, NamedTuple

import pyarrow as pa

BLOCK_BYTES = 1024**2
BATCH_BYTES = 16 * 1024**2
MAX_BUFFERED_BYTES = 64 * 1024**2

_UNDEFINED_IN_CP1252 = (0x81, 0x8D, 0x8F, 0x90, 0x9D)

# A record ends at an unquoted line break. A quote only opens quoting at the start of a field.
_RECORD_PATTERN = re.compile(
    r'(?:[^"\r\n]++|(?<![^;\n])"(?:[^"]++|"")*+"?|"|\r(?!\n))++'
)

# Exceptions the standard library raises for truncated, corrupt or encrypted archives.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class Block(NamedTuple):
    """Consecutive records from one archive member, or an error code for unreadable input."""

    member_name: str | None = None
    fault: str | None = None
    header: str | None = None
    header_no: int = 1
    first_record_no: int = 1
    records: tuple[str, ...] = ()


BLOCK_SCHEMA = pa.schema(
    {
        "member_name": pa.string(),
        "fault": pa.string(),
        "header": pa.string(),
        "header_no": pa.int64(),
        "first_record_no": pa.int64(),
        "records": pa.list_(pa.string()),
    }
)


def explode_blocks(
    column: str,
    read_blocks: Callable[[bytes], Iterable[Block]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Explode the binary `column` into one row per block, preserving the other columns."""
    for batch in batches:
        metadata = batch.drop_columns([column])
        row_indices, blocks, batch_size = [], [], 0
        for row_index, content in enumerate(batch[column]):
            for block in read_blocks(content.as_py()):
                row_indices.append(row_index)
                blocks.append(block)
                batch_size += sum(map(len, block.records))
                if batch_size >= BATCH_BYTES:
                    yield _build_record_batch(metadata.take(row_indices), blocks)
                    row_indices, blocks, batch_size = [], [], 0
        if blocks:
            yield _build_record_batch(metadata.take(row_indices), blocks)


def read_archive_blocks(
    content: bytes, block_bytes: int = BLOCK_BYTES, held_bytes: int = MAX_BUFFERED_BYTES
) -> Iterator[Block]:
    """Yield record blocks from an archive's top-level CSV members.

    A first pass validates every CSV member, so a corrupt archive never emits any records. It
    buffers up to `held_bytes` of decompressed data; only members beyond that limit are read twice.
    Other members are never opened. Members with the same name are ordered by checksum rather than
    position in the archive, and record numbering continues across them.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = sorted(
            filter(is_csv, archive.infolist()), key=lambda m: (m.CRC, m.file_size)
        )
        cumulative_sizes = accumulate(member.file_size for member in members)
        validation_results = [
            _validate_member(archive.open(member), hold=cumulative_size <= held_bytes)
            for member, cumulative_size in zip(members, cumulative_sizes, strict=True)
        ]
    except CORRUPT_ARCHIVE_ERRORS:
        yield Block(fault="unreadable")
        return
    if not members:
        yield Block(fault="no_csv")
    record_counts = Counter()
    for member, (valid_encoding, buffered) in zip(
        members, validation_results, strict=True
    ):
        name = member.filename
        if not valid_encoding:
            yield Block(name, "bad_encoding")
            continue
        stream = archive.open(member) if buffered is None else io.BytesIO(buffered)
        for block in _read_member_blocks(
            name, stream, block_bytes, record_counts[name]
        ):
            record_counts[name] += len(block.records)
            yield block


def read_file_blocks(content: bytes) -> Iterator[Block]:
    """Yield record blocks from a standalone CSV file."""
    if _is_cp1252(content):
        yield from _read_member_blocks(None, io.BytesIO(content), BLOCK_BYTES, before=0)
    else:
        yield Block(fault="bad_encoding")


def is_csv(member: zipfile.ZipInfo) -> bool:
    """Return whether a member is a CSV file at the top level of its archive."""
    return member.filename.endswith(".csv") and "/" not in member.filename


def _is_cp1252(data: bytes) -> bool:
    return not any(byte in data for byte in _UNDEFINED_IN_CP1252)


def _validate_member(member: IO[bytes], hold: bool) -> tuple[bool, bytes | None]:
    """Return whether a member is valid cp1252, along with its bytes if `hold` is set.

    The member is read in full because corruption is only detected at the end.
    """
    valid_encoding, chunks = True, []
    while chunk := member.read(BLOCK_BYTES):
        valid_encoding &= _is_cp1252(chunk)
        if hold:
            chunks.append(chunk)
    return valid_encoding, b"".join(chunks) if hold else None


def _read_member_blocks(
    name: str | None, member: IO[bytes], block_bytes: int, before: int
) -> Iterator[Block]:
    header, record_count, text = None, before, ""
    while True:
        read_size = max(block_bytes, len(text))
        chunk = member.read(read_size)
        text += chunk.decode("cp1252")
        matches = list(_RECORD_PATTERN.finditer(text))
        at_eof = len(chunk) < read_size
        # The last record may continue in the next chunk.
        text = text[matches.pop().start() :] if matches and not at_eof else ""
        records = tuple(match.group() for match in matches)
        if records:
            header = header or records[0]
            yield Block(name, None, header, before + 1, record_count + 1, records)
            record_count += len(records)
        if at_eof:
            break
    if header is None:
        yield Block(name)


def _build_record_batch(
    metadata: pa.RecordBatch, blocks: list[Block]
) -> pa.RecordBatch:
    columns = map(pa.array, zip(*blocks, strict=True), BLOCK_SCHEMA.types)
    return pa.record_batch(
        [*metadata.columns, *columns], [*metadata.schema.names, *Block._fields]
    )
