"""WARC archives of web pages, read back through an index.

Writing: every task writes one archive, each record its own gzip member, and
returns one index row per record: archive, offset, length, URL and payload
digest. The index is the table of contents: an archive that a failed or
repeated attempt left behind is in no index row and is never read.

Reading: the wanted index rows are dealt out by stretches of an archive and
sorted by offset; neighbouring byte ranges are fetched in one read.

Of records with the same payload of at least `REVISIT_BYTES`, the one with the
largest id holds it as a response and the others revisit it; smaller payloads
are all responses. A null payload is empty. A null URL leaves out the header. A URL
with blanks or letters beyond ASCII is escaped, and also kept as it was for reading back.
Rows that repeat the largest id are responses too. Empty tables give no
records. Other columns are not read. Archives are in the session's shared
checkpoint folder, in any file system that pyarrow opens.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.sources.tables import table
from ridewise.sources.workspace import new_work_dir

REVISIT_BYTES = 1000
RESPONSE, REVISIT = "response", "revisit"

# Bytes of an archive that a read task covers, the largest single read, and
# the unwanted bytes that a read passes over rather than starting anew.
STRETCH, READ_BYTES, GAP = 16 << 20, 8 << 20, 64 << 10

# Characters that an address keeps as they are, escapes such as %20 included.
PRINTABLE = "".join(map(chr, range(33, 127)))

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = ("archive string, offset long, length long, page_id long, url string, "
                "payload_digest string, record_type string")
RECORD_SCHEMA = ("page_id long, url string, payload_bytes long, payload_digest string, "
                 "record_type string, refers_to long, payload string")


def open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI."""
    local = re.fullmatch(r"(?:file:)?/*(/.*)", uri)
    return (pafs.LocalFileSystem(), local[1]) if local else pafs.FileSystem.from_uri(uri)


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str,
                 refers_to: int | None, date: str) -> bytes:
    """One WARC record. With `refers_to`, a revisit without the payload."""
    revisit = refers_to is not None
    block = b"" if revisit else HTTP_HEAD + payload
    head = ["WARC/1.1", f"WARC-Type: {REVISIT if revisit else RESPONSE}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {len(payload)}"]
    if url is not None:
        address = quote(url, safe=PRINTABLE)
        head.append(f"WARC-Target-URI: {address}")
        if address != url:
            head.append(f"X-Source-URL: {json.dumps(url)}")
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """A record's headers and its payload, which is empty for a revisit."""
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines[1:])
    block = rest[:int(headers["Content-Length"])]
    return headers, block.partition(b"\r\n\r\n")[2]


def assign_records(pages: DataFrame) -> DataFrame:
    """Each page with its payload's digest and, for a revisit, the page that holds the payload."""
    payload = F.coalesce("html", F.lit(""))
    key = F.when(F.octet_length(payload) >= REVISIT_BYTES, F.sha2(payload, 256))
    holders = (pages.select("page_id", key.alias("same")).where(F.col("same").isNotNull())
               .groupBy("same").agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("copies"))
               .where(F.col("copies") > 1)
               # Keyed anew, so that Spark may split a payload that very many pages share.
               .select(F.unhex("same").alias("same"), "holder"))
    return (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"),
                         F.sha1(payload).alias("digest"), F.unhex(key).alias("same"))
            .join(holders, "same", "left")
            .select("page_id", "url", "payload", "digest",
                    F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder")).alias("refers_to")))


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write the output of `assign_records` to archives in `folder` and return their index."""
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = open_folder(folder)
        files.create_dir(f"{path}/archives", recursive=True)
        archive, offset = f"archives/{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{path}/{archive}", compression=None) as out:
            for batch in batches:
                rows = []
                for page_id, url, payload, digest, refers_to in zip(*(batch[c] for c in batch)):
                    page_id, refers_to = (None if pd.isna(x) else int(x) for x in (page_id, refers_to))
                    data = gzip.compress(record_bytes(page_id, url, payload.encode(), digest, refers_to, date),
                                         compresslevel=5, mtime=0)
                    out.write(data)
                    rows.append((archive, offset, len(data), page_id, url, digest,
                                 RESPONSE if refers_to is None else REVISIT))
                    offset += len(data)
                yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64"})

    columns = [c.split()[0] for c in INDEX_SCHEMA.split(", ")]
    records.mapInPandas(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return records.sparkSession.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records that the given index rows point to; `payloads` False leaves their text out.

    Fails when a payload does not have the digest that its record states.
    """
    def fetch(files: pafs.FileSystem, path: str, run: list[tuple[int, int]]) -> Iterator[tuple]:
        start = run[0][0]
        with files.open_input_file(path) as file:
            data = file.read_at(run[-1][0] + run[-1][1] - start, start)
        for offset, length in run:
            headers, payload = parse_record(gzip.decompress(data[offset - start:offset - start + length]))
            digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
            response = headers["WARC-Type"] == RESPONSE
            if response and hashlib.sha1(payload).hexdigest() != digest:
                raise ValueError(f"damaged payload at {path}:{offset}")
            ids = [re.sub(r"\D", "", headers.get(h, "")) if "-" not in headers.get(h, "")
                   else "-" + re.sub(r"\D", "", headers[h]) for h in ("WARC-Record-ID", "WARC-Refers-To")]
            page_id, refers_to = (int(i) if i else None for i in ids)
            url = json.loads(headers["X-Source-URL"]) if "X-Source-URL" in headers else headers.get("WARC-Target-URI")
            yield (page_id, url, int(headers["X-Payload-Length"]), digest,
                   headers["WARC-Type"], refers_to, payload.decode() if payloads and response else None)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = open_folder(folder)
        for batch in batches:
            run: list[tuple[int, int]] = []
            runs = [("", run)]
            for archive, offset, length in batch.itertuples(index=False):
                if (archive != runs[-1][0] or offset - sum(run[-1]) > GAP
                        or offset + length - run[0][0] > READ_BYTES):
                    run = []
                    runs.append((archive, run))
                run.append((offset, length))
            for archive, run in runs[1:]:
                rows = pd.DataFrame(fetch(files, f"{path}/{archive}", run), columns=columns)
                yield rows.astype({"page_id": "Int64", "refers_to": "Int64"})

    columns = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
    stretch = F.floor(F.col("offset") / STRETCH)
    # The index is small beside what it points to, so the tasks are counted by the latter.
    tasks = max(index.sparkSession.sparkContext.defaultParallelism,
                (index.agg(F.sum("length")).first()[0] or 0) // STRETCH)
    return (index.select("archive", "offset", "length").repartition(tasks, "archive", stretch)
            .sortWithinPartitions("archive", "offset").mapInPandas(read, RECORD_SCHEMA))


def archived_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every row of `pages` and report each record as read back."""
    folder = new_work_dir(spark, "warc")
    index = write_archives(assign_records(table(spark, tables_dir, "pages")), folder)
    return read_records(index, folder, payloads=False).drop("payload", "url")
