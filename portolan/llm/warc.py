"""Stores web pages as WARC records in seekable Zstandard bundles, and reads them back.

Records are grouped into frames that decompress independently; each bundle ends with a seek
table (a skippable frame with the sizes of all others), so it is both a plain ``.zst`` stream
and open to random access. An index maps each record to its bundle, frame and place in it.

Spark writes the files itself, so they reach any file system it knows and a lost or repeated
task leaves no half-written bundle: a bundle is one row of a text table in its own folder, less
its last four bytes, which are the same in every seek table and are written as the line end.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.tables import join_checked, stored
from portolan.storage import list_folder

#: Numbers of the seekable Zstandard format: skippable frame with a seek table, its footer.
SKIPPABLE, FOOTER = 0x184D2A5E, 0x8F92EAB1
MIN_REVISIT_BYTES = 100
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORDS = "page_id string, url string, payload binary, digest string, refers_to string"


def with_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``page_id`` (text), ``url``, ``payload``, ``digest`` (SHA-256) and ``refers_to``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, all but the one with the
    smallest page_id refer to it. A null html is an empty payload.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary")
                        .alias("payload")).withColumn("digest", F.sha2("payload", 256))
    first = stored(rows.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
                   .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
                   .where("n > 1").select("digest", "first_id"), "repeated-payloads")
    return join_checked(rows, first, "digest").select(
        F.col("page_id").cast("string").alias("page_id"), "url", "payload", "digest",
        F.when(F.col("page_id") != F.col("first_id"), F.col("first_id").cast("string"))
        .alias("refers_to"))


def record(page_id: str | None, url: str | None, payload: bytes, digest: str,
           refers_to: str | None) -> bytes:
    """One WARC 1.1 record. A revisit has no payload but names the record that does."""
    block = HTTP_HEAD + (b"" if refers_to is not None else payload)
    head = [("WARC-Type", "response" if refers_to is None else "revisit"),
            ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
            ("WARC-Date", "1970-01-01T00:00:00Z"),
            ("WARC-Payload-Digest", f"sha256:{digest}"),
            ("X-Payload-Length", str(len(payload))),
            ("Content-Type", "application/http; msgtype=response"),
            ("Content-Length", str(len(block)))]
    if url is not None:
        clean = "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
        head.append(("WARC-Target-URI", clean))
    if refers_to is not None:
        head += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), (
            "WARC-Profile",
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    lines = "".join(f"{name}: {value}\r\n" for name, value in head)
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "surrogatepass") + b"\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and payload of each record of a decompressed frame."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "surrogatepass").split("\r\n")[1:]
        head = dict(line.split(": ", 1) for line in lines)
        stop = end + 4 + int(head["Content-Length"])
        yield at, head, data[end + 4 + len(HTTP_HEAD):stop]
        at = stop + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """Skippable frame with the compressed and decompressed size of each frame."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    footer = struct.pack("<IBI", len(frames), 0, FOOTER)
    return struct.pack("<II", SKIPPABLE, len(entries) + len(footer)) + entries + footer


def read_seek_table(bundle: bytes) -> list[tuple[int, int, int]]:
    """Offset, compressed and decompressed size of each frame of a bundle."""
    count, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != FOOTER:
        raise ValueError("the bundle has no seek table")
    sizes = struct.iter_unpack("<II", bundle[-9 - 8 * count:-9])
    out, at = [], 0
    for packed, full in sizes:
        out.append((at, packed, full))
        at += packed
    return out


def _bundles(frame_bytes: int, bundle_bytes: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compress = zstandard.ZstdCompressor(level=3, write_content_size=True).compress
        body, frames, pending, size = [], [], [], 0

        def close_frame():
            nonlocal pending, size
            data = b"".join(pending)
            if data:
                body.append(compress(data))
                frames.append((len(body[-1]), len(data)))
            pending, size = [], 0

        def close_bundle():
            nonlocal body, frames
            close_frame()
            if frames:
                whole = b"".join(body) + seek_table(frames)
                yield pd.DataFrame({"value": [whole[:-4]]})
            body, frames = [], []

        for batch in batches:
            for row in batch.itertuples(index=False):
                pending.append(record(*[None if x is None or x != x else x for x in row]))
                size += len(pending[-1])
                if size >= frame_bytes:
                    close_frame()
                if sum(map(len, body)) >= bundle_bytes:
                    yield from close_bundle()
        yield from close_bundle()
    return pack


def write_bundles(pages: DataFrame, path: str, frame_bytes: int = 1 << 20,
                  bundle_bytes: int = 16 << 20) -> None:
    """Writes ``pages`` (``page_id``, ``url``, ``html``) as bundles in the new folder ``path``.

    Frames close at ``frame_bytes`` of records and bundles at ``bundle_bytes`` compressed, so a
    task holds one bundle; a larger record gets a frame of its own. Every row is one record,
    repeated ones included; extra columns are not stored. An empty table gives no bundle.
    """
    packed = with_revisits(pages).mapInPandas(_bundles(frame_bytes, bundle_bytes), "value binary")
    (packed.select(F.col("value").cast("string").alias("value"))
     .write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1")
     .option("lineSep", struct.pack("<I", FOOTER).decode("latin-1")).text(path))


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the bundles in ``path``: where they are (``bundle``, ``frame``, the frame's
    ``frame_start`` and ``frame_bytes``, ``offset`` in the decompressed frame), ``page_id``, ``url``, ``record_type``,
    ``payload_bytes`` and ``payload_digest`` of the full payload, ``refers_to``, and
    ``payload`` (empty for revisits)."""
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for name, bundle in zip(batch.path, batch.content):
                for number, (at, packed, _) in enumerate(read_seek_table(bundle)):
                    rows = []
                    for offset, head, payload in parse_records(decompress(bundle[at:at + packed])):
                        refers = head.get("WARC-Refers-To")
                        rows.append((
                            name, number, at, packed, offset, head["WARC-Record-ID"][10:-1] or None,
                            head.get("WARC-Target-URI"), head["WARC-Type"],
                            int(head["X-Payload-Length"]), head["WARC-Payload-Digest"][7:],
                            refers and refers[10:-1], payload))
                    yield pd.DataFrame(rows, columns=names)

    kinds = ("bundle string, frame long, frame_start long, frame_bytes long, offset long, page_id "
             "string, url string, record_type string, payload_bytes long, payload_digest string, "
             "refers_to string, payload binary")
    names = [k.split()[0] for k in kinds.split(", ")]
    if not _has_files(spark, path):
        return spark.createDataFrame([], kinds)
    return _files(spark, path).select("path", "content").mapInPandas(unpack, kinds)


def _has_files(spark: SparkSession, path: str) -> bool:
    return any(n.startswith("part-") for n in list_folder(spark, path))


def write_index(spark: SparkSession, path: str, index: str) -> None:
    """Stores where each record of the bundles in ``path`` lies, as the new table ``index``."""
    read_records(spark, path).drop("payload").write.parquet(index)


def fetch(spark: SparkSession, index: str, page_ids: list[str]) -> DataFrame:
    """Payloads of some records: ``page_id``, ``payload``.

    ``index`` comes from ``write_index``. Only the frames that hold the records are read, so the
    bundles must lie where Arrow can open files: on a local disk, HDFS, S3 or the like. A revisit
    gives what it refers to; an unknown id gives no row.
    """
    records = spark.read.parquet(index)
    wanted = records.where(F.col("page_id").isin(page_ids)).select(
        "page_id", F.coalesce("refers_to", "page_id").alias("held_by"))
    places = (records.where("record_type = 'response'")
              .withColumnRenamed("page_id", "held_by")
              .join(wanted, "held_by").dropDuplicates(["page_id"]))

    @F.pandas_udf("binary")
    def cut(bundles: pd.Series, starts: pd.Series, sizes: pd.Series,
            offsets: pd.Series) -> pd.Series:
        out = []
        for bundle, start, size, offset in zip(bundles, starts, sizes, offsets):
            files, name = fs.FileSystem.from_uri(bundle)
            with files.open_input_file(name) as file:
                data = zstandard.ZstdDecompressor().decompress(file.read_at(size, start))
            out.append(next(parse_records(data[offset:]))[2])
        return pd.Series(out, dtype=object)

    return places.select(
        "page_id", cut("bundle", "frame_start", "frame_bytes", "offset").alias("payload"))
