"""Read and write WARC files (ISO 28500), uncompressed or with one gzip member per record.

Tasks stream the files through Arrow's file systems, so a folder may be on a shared disk, HDFS or
an object store, and only one record is in memory at a time.
"""

import hashlib
import io
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, count
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.corpus import staged
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.files import Folder

MAX_FILE_BYTES = 2**30

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_PREFIX = b"WARC/1."
_DOUBLE_CRLF = b"\r\n\r\n"
_READ_BYTES = 2**13
_MAX_HEADER_BYTES = 2**20
_BATCH_BYTES = 2**22
_FILE_SCHEMA = pa.schema(
    {"file": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "intact": pa.bool_(),
        "headers": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
    }
)


class Extent(NamedTuple):
    """A byte range in a file: either a record, or unparseable bytes with no headers."""

    offset: int
    length: int
    intact: bool
    headers: dict[str, str]
    block: bytes | None


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as resource records to a new or empty folder.

    Returns each ``file`` with ``n_records`` and ``n_bytes``. Every row becomes a record; null HTML
    is written as an empty block, and a null URL as ``about:blank``. Files are moved to their final
    names only once complete, and a retried task writes the same files.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.make()
    date = f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    write = partial(
        _write_files, folder=target.uri(), date=date, max_bytes=max_file_bytes
    )
    rows = pages.select(
        "page_id", col("url").cast("binary"), col("html").cast("binary")
    )
    return staged(rows.mapInArrow(write, from_arrow_schema(_FILE_SCHEMA)), "archive")


def list_archive(spark: SparkSession, folder: str) -> DataFrame:
    """List WARC files recursively, as the root URI ``folder`` and the relative path ``file``."""
    root = Folder(spark, folder).uri()
    reader = spark.read.format("binaryFile")
    files = reader.load(
        root, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    relative_path = substr(col("path"), lit(len(root) + 2))
    return files.select(lit(root).alias("folder"), relative_path.alias("file"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read every extent in an archive, with its source ``file``. Header names are lowercased."""
    files = list_archive(spark, folder).repartition(shuffle_partitions(spark), "file")
    return files.mapInArrow(_read_files, from_arrow_schema(_RECORD_SCHEMA))


def resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop folder URI to an Arrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", folder), safe=":/@"))


def open_file(folder: str, name: str) -> BinaryIO:
    fs, path = resolve_filesystem(folder)
    return io.BufferedReader(fs.open_input_file(f"{path}/{name}"), 2**20)


def scan(file: BinaryIO, compressed: bool) -> Iterator[Extent]:
    """Yield extents that cover the file exactly, resuming at the next record after corrupt data."""
    read_record, marker = (
        (_read_gzip_member, _GZIP_MAGIC)
        if compressed
        else (_read_uncompressed_record, _VERSION_PREFIX)
    )
    size = file.seek(0, io.SEEK_END)
    previous_end = offset = 0
    while offset < size:
        record = read_record(file, offset, size)
        if record is None:
            offset = _find_marker(file, marker, offset + 1, size)
            continue
        if previous_end < offset:
            yield Extent(previous_end, offset - previous_end, False, {}, None)
        yield record
        previous_end = offset = offset + record.length
    if previous_end < size:
        yield Extent(previous_end, size - previous_end, False, {}, None)


def encode_record(
    page_id: int | None, url: bytes | None, html: bytes | None, date: str
) -> bytes:
    block = html or b""
    target_uri = quote(url or b"about:blank", safe="%/:=&?~#+!$,;'@()*[]")
    digest = hashlib.sha256(block).hexdigest()
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{target_uri} {page_id} {digest}")
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    def encode_gzip_member(*row: pa.Scalar) -> bytes:
        compressor = zlib.compressobj(level=1, wbits=31)
        record = encode_record(*(value.as_py() for value in row), date)
        return compressor.compress(record) + compressor.flush()

    members = chain.from_iterable(
        map(encode_gzip_member, *batch.columns) for batch in batches
    )
    fs, path = resolve_filesystem(folder)
    task = TaskContext.get()
    for file_index, first_member in zip(count(), members):
        name = f"pages-{task.partitionId():06d}-{file_index:04d}.warc.gz"
        temp_path = f"{path}/.{name}.{task.taskAttemptId()}.open"
        num_records = size = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            for member in chain([first_member], members):
                file.write(member)
                num_records, size = num_records + 1, size + len(member)
                if size >= max_bytes:
                    break
        fs.move(temp_path, f"{path}/{name}")
        yield pa.record_batch([[name], [num_records], [size]], _FILE_SCHEMA)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for file_info in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(file_info["folder"], file_info["file"]) as file:
            for extent in scan(file, file_info["file"].endswith(".gz")):
                rows.append({"file": file_info["file"], **extent._asdict()})
                size += len(extent.block or b"") + 512
                if size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_gzip_member(file: BinaryIO, offset: int, size: int) -> Extent | None:
    file.seek(offset)
    decompressor = zlib.decompressobj(wbits=31)
    buffer = io.BytesIO()
    try:
        while not decompressor.eof and file.tell() < size:
            buffer.write(decompressor.decompress(file.read(_READ_BYTES)))
    except zlib.error:
        return None
    uncompressed_size = buffer.tell()
    record = (
        _read_uncompressed_record(buffer, 0, uncompressed_size)
        if decompressor.eof
        else None
    )
    if record is None or record.length != uncompressed_size:
        return None
    return record._replace(
        offset=offset, length=file.tell() - len(decompressor.unused_data) - offset
    )


def _read_uncompressed_record(file: BinaryIO, offset: int, size: int) -> Extent | None:
    file.seek(offset)
    if not file.readline(16).startswith(_VERSION_PREFIX):
        return None
    raw_headers = b""
    while (line := file.readline(_MAX_HEADER_BYTES - len(raw_headers))) != b"\r\n":
        if not line:
            return None
        raw_headers += line
    unfolded = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace"))
    fields = (field.partition(":") for field in unfolded.split("\r\n") if field)
    headers = {name.lower(): value.strip() for name, _, value in fields}
    content_length = headers.get("content-length", "")
    if (
        not re.fullmatch("[0-9]{1,18}", content_length)
        or file.tell() + int(content_length) > size
    ):
        return None
    block = file.read(int(content_length))
    if file.read(len(_DOUBLE_CRLF)) != _DOUBLE_CRLF:
        return None
    return Extent(
        offset, file.tell() - offset, _verify_digest(headers, block), headers, block
    )


def _verify_digest(headers: dict[str, str], block: bytes) -> bool:
    """Check a block against its hex or Base32 digest. A missing or unsupported digest passes."""
    algorithm, _, expected = headers.get("warc-block-digest", "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected == digest.hex() or (
        expected.rstrip("=") == b32encode(digest).decode().lower().rstrip("=")
    )


def _find_marker(file: BinaryIO, marker: bytes, start: int, size: int) -> int:
    for offset in range(start, size, _READ_BYTES):
        file.seek(offset)
        position = file.read(_READ_BYTES + len(marker) - 1).find(marker)
        if position >= 0:
            return offset + position
    return size
