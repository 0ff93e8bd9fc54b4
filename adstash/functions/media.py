"""Measuring stored media files from their bytes.

Size and SHA-256 are Spark expressions over the whole content.  Format,
pixel size and audio length come from the file header, read by a small
Python parser in an Arrow UDF.  The format is decided by the
bytes, never by the file name: images are always named ``.jpg`` whatever
they hold.

To keep Arrow batches small, the parser first sees only the first
:data:`HEAD_BYTES` bytes of each file.  In the rare case that a header runs
past them (a JPEG with a large metadata segment before its frame header, a
WAV with large chunks before ``data``), it says so, and only those files are
parsed again with their whole content.

:func:`measure_at` opens the files of a store by path instead.  It hashes them
in blocks and reads single header fields, so its memory does not depend on
their size.
"""

from __future__ import annotations

import hashlib
import io
import struct
import sys

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adstash.functions.columns import path_part, sha256_hex

# Ship this module's parser to the Python workers with the UDF itself, so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEAD_BYTES = 65536
#: Bytes that are hashed at a time.
BLOCK = 1 << 20

MEASURE_SCHEMA = T.StructType([
    T.StructField("format", T.StringType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("need_more", T.BooleanType()),
])

# JPEG start-of-frame markers that carry the frame size (baseline,
# extended, progressive, lossless; Huffman and arithmetic coded).
_SOF_MARKERS = {0xC0, 0xC1, 0xC2, 0xC3, 0xC5, 0xC6, 0xC7, 0xC9, 0xCA, 0xCB, 0xCD, 0xCE, 0xCF}
# Markers that stand alone, with no length field.
_STANDALONE = {0x01, 0xD0, 0xD1, 0xD2, 0xD3, 0xD4, 0xD5, 0xD6, 0xD7, 0xD8}


class _NeedMore(Exception):
    """The header continues past the bytes at hand."""


class StoredBytes:
    """An open file of ``size`` bytes that is indexed like a bytes object."""

    def __init__(self, file: io.BufferedIOBase, size: int):
        self.file, self.size = file, size

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, at: int | slice) -> int | bytes:
        if not isinstance(at, slice):
            return self[at:at + 1][0]
        start, stop, _ = at.indices(self.size)
        self.file.seek(start)
        return self.file.read(max(0, stop - start))

    def startswith(self, prefix: bytes) -> bool:
        return self[:len(prefix)] == prefix


def _need(buf: bytes | StoredBytes, end: int, total: int) -> None:
    if end > len(buf):
        if total > len(buf):
            raise _NeedMore
        raise ValueError("truncated")


def _png(b: bytes, total: int):
    _need(b, 24, total)
    if b[12:16] != b"IHDR":
        return None
    w, h = struct.unpack(">II", b[16:24])
    return ("png", w, h, None)


def _gif(b: bytes, total: int):
    _need(b, 10, total)
    w, h = struct.unpack("<HH", b[6:10])
    return ("gif", w, h, None)


def _jpeg(b: bytes, total: int):
    i = 2
    while True:
        _need(b, i + 2, total)
        if b[i] != 0xFF:
            return None
        marker = b[i + 1]
        if marker == 0xFF:  # fill byte
            i += 1
            continue
        if marker in _STANDALONE:
            i += 2
            continue
        if marker in (0xD9, 0xDA):  # end of image or start of scan before a frame
            return None
        _need(b, i + 4, total)
        seg_len = struct.unpack(">H", b[i + 2:i + 4])[0]
        if seg_len < 2:
            return None
        if marker in _SOF_MARKERS:
            _need(b, i + 9, total)
            h, w = struct.unpack(">HH", b[i + 5:i + 9])
            return ("jpeg", w, h, None)
        i += 2 + seg_len


def _webp(b: bytes, total: int):
    _need(b, 20, total)
    chunk = b[12:16]
    if chunk == b"VP8 ":
        _need(b, 30, total)
        if b[23:26] != b"\x9d\x01\x2a":
            return None
        w, h = struct.unpack("<HH", b[26:30])
        return ("webp", w & 0x3FFF, h & 0x3FFF, None)
    if chunk == b"VP8L":
        _need(b, 25, total)
        if b[20] != 0x2F:
            return None
        bits = int.from_bytes(b[21:25], "little")
        return ("webp", (bits & 0x3FFF) + 1, ((bits >> 14) & 0x3FFF) + 1, None)
    if chunk == b"VP8X":
        _need(b, 30, total)
        w = int.from_bytes(b[24:27], "little") + 1
        h = int.from_bytes(b[27:30], "little") + 1
        return ("webp", w, h, None)
    return None


def _wav(b: bytes, total: int):
    i = 12
    rate = align = None
    data_size = None
    while data_size is None or rate is None:
        _need(b, i + 8, total)
        cid = b[i:i + 4]
        size = struct.unpack("<I", b[i + 4:i + 8])[0]
        if cid == b"fmt ":
            if size < 16:
                return None
            _need(b, i + 24, total)
            _, _, rate, _, align = struct.unpack("<HHIIH", b[i + 8:i + 22])
        elif cid == b"data":
            data_size = size
        i += 8 + size + (size & 1)
    if not rate or not align:
        return None
    return ("wav", None, None, data_size / align / rate)


def measure_header(buf: bytes | StoredBytes | None, total: int | None) -> tuple:
    """``(format, width, height, duration, need_more)`` of one file.

    ``buf`` holds the first bytes of a file of ``total`` bytes.  A header
    that is cut short or does not hold together gives all nulls.
    """
    if buf is None:
        return (None, None, None, None, False)
    b = buf if isinstance(buf, StoredBytes) else bytes(buf)
    total = len(b) if total is None else int(total)
    try:
        if b.startswith(b"\x89PNG\r\n\x1a\n"):
            found = _png(b, total)
        elif b[:6] in (b"GIF87a", b"GIF89a"):
            found = _gif(b, total)
        elif b.startswith(b"\xff\xd8"):
            found = _jpeg(b, total)
        elif b[:4] == b"RIFF" and b[8:12] == b"WEBP":
            found = _webp(b, total)
        elif b[:4] == b"RIFF" and b[8:12] == b"WAVE":
            found = _wav(b, total)
        elif b[4:8] == b"ftyp":
            found = ("mp4", None, None, None)
        else:
            found = None
    except _NeedMore:
        return (None, None, None, None, True)
    except (ValueError, struct.error):
        found = None
    if found is None:
        return (None, None, None, None, False)
    fmt, w, h, dur = found
    if (w is not None and not 0 <= w < 2**31) or (h is not None and not 0 <= h < 2**31):
        return (None, None, None, None, False)
    return (fmt, w, h, dur, False)


#: File headers that are held as Python objects at a time.
HEADS_AT_ONCE = 100


@F.arrow_udf(MEASURE_SCHEMA)
def _measure(head: pa.Array, total: pa.Array) -> pa.Array:
    measures = pa.struct([("format", pa.string()), ("width", pa.int32()), ("height", pa.int32()),
                          ("duration", pa.float64()), ("need_more", pa.bool_())])
    rows = []
    for at in range(0, len(head), HEADS_AT_ONCE):
        some = zip(head.slice(at, HEADS_AT_ONCE).to_pylist(), total.slice(at, HEADS_AT_ONCE).to_pylist())
        rows += [dict(zip(measures.names, measure_header(h, t))) for h, t in some]
    return pa.array(rows, measures)


def measure_content(df: DataFrame, content: str = "content") -> DataFrame:
    """Add ``size, checksum, format, width, height, duration`` and drop the content.

    Header parsing sees a bounded prefix first; files whose header goes on
    past it are parsed again from their whole content.
    """
    size = F.octet_length(F.col(content)).cast("bigint")
    first = df.withColumn("size", size).withColumn("checksum", sha256_hex(content)).withColumn(
        "m1", _measure(F.substring(F.col(content), 1, HEAD_BYTES), F.col("size"))
    )
    second = first.withColumn(
        "m2", _measure(F.when(F.col("m1.need_more"), F.col(content)), F.col("size"))
    )
    m = F.when(F.col("m1.need_more"), F.col("m2")).otherwise(F.col("m1"))
    return second.withColumn("m", m).select(
        *[c for c in df.columns if c != content],
        "size", "checksum",
        F.col("m.format").alias("format"),
        F.col("m.width").cast("int").alias("width"),
        F.col("m.height").cast("int").alias("height"),
        F.col("m.duration").alias("duration"),
    )


def measure_file(store: fs.FileSystem, name: str, hashed: bool = True) -> tuple:
    """``(size, checksum, format, width, height, duration)`` of one file; all null if there is none."""
    info = store.get_file_info(name)
    if info.type != fs.FileType.File:
        return (None,) * 6
    with store.open_input_file(name) as opened:
        digest = hashlib.sha256()
        while hashed and (block := opened.read(BLOCK)):
            digest.update(block)
        header = measure_header(StoredBytes(io.BufferedReader(opened), info.size), info.size)
    return (info.size, digest.hexdigest() if hashed else None, *header[:4])


def measure_at(path: Column | str, root: str, hashed: bool = True) -> Column:
    """The measures of the file at each ``path`` under the store folder ``root``, as a struct.

    ``root`` is a URI or local path that PyArrow's file systems can open.
    """
    @F.pandas_udf("size long, checksum string, format string, width int, height int, duration double")
    def measured(paths: pd.Series) -> pd.DataFrame:
        store, folder = fs.FileSystem.from_uri(root)
        rows = [measure_file(store, folder + p.removeprefix(root), hashed) for p in paths]
        frame = pd.DataFrame(rows, columns=["size", "checksum", "format", "width", "height", "duration"], dtype="object")
        return frame.astype({"size": "Int64", "width": "Int32", "height": "Int32", "duration": "Float64"})

    return measured.asNondeterministic()(path)


def store_parts(path: Column | str = "path") -> list[Column]:
    """``kind, month, file_name``: the last three parts of a store path."""
    return [
        path_part(path, 3).alias("kind"),
        path_part(path, 2).alias("month"),
        path_part(path, 1).alias("file_name"),
    ]
