"""Web archives (WARC) of crawled pages, with an index of byte ranges.

Writing: every task writes one ``.warc.gz`` file, a gzip member per record, and
returns an index row per record: file, offset, length, URL and payload digest.
The index is stored by Spark, so it names only files of tasks that succeeded;
a task that is run again writes a file of its own.

Reading: the selected index rows are sorted by file and offset, neighbouring
ranges are joined into few large reads, and each record is unpacked and parsed.

Of pages with equal payloads of at least ``SMALLEST_REVISIT`` bytes the one with
the smallest identifier is stored as a response; the others become revisit
records that refer to it and hold the HTTP header but no payload. Smaller
payloads are always stored.

Defined results for odd input: a null payload is empty; a null URL leaves its
header out; pages with a null identifier are always responses, as are rows that
repeat the response's identifier; an empty table gives an empty result.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypotheca.session import new_work_dir
from hypotheca.sources.sinks import materialize
from hypotheca.sources.tables import read_table

SMALLEST_REVISIT = 100
LARGEST_GAP = 64 << 10  # bytes between two records that are still read at once
LARGEST_READ = 8 << 20
BYTES_PER_TASK = 16 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "file string, offset bigint, length bigint, page_id bigint, url string, digest string"
RECORD_SCHEMA = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
                 "payload_digest string, payload binary")


def _revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, payload ``digest`` and ``refers_to`` of the pages whose payload an earlier page has."""
    digests = materialize(pages.where((F.octet_length("html") >= SMALLEST_REVISIT) & F.col("page_id").isNotNull())
                          .select("page_id", F.sha2("html", 256).alias("digest")), "page_digests")
    first = (digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").drop("n"))
    # Stored first: a join of two stored tables can be split where very many pages share a payload.
    first = materialize(first, "first_payloads")
    return digests.join(first, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()


def record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None) -> tuple[bytes, str]:
    """One WARC record and its payload digest."""
    payload = (html or "").encode()
    digest = hashlib.sha256(payload).hexdigest()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http; msgtype=response"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", digest


def parse(data: bytes) -> tuple:
    """The fields of ``RECORD_SCHEMA`` from one record; digest and size of a stored
    payload are computed from it, those of a revisit come from its headers."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = fields["WARC-Record-ID"].removeprefix("<urn:page:").rstrip(">")
    common = (int(page) if page else None, fields.get("WARC-Target-URI"), fields["WARC-Type"])
    if fields["WARC-Type"] == "revisit":
        size = int(http.rpartition(b"Content-Length: ")[2])
        refers_to = int(fields["WARC-Refers-To"].removeprefix("<urn:page:").rstrip(">"))
        return (*common, refers_to, size, fields["WARC-Payload-Digest"].removeprefix("sha256:"), None)
    return (*common, None, len(payload), hashlib.sha256(payload).hexdigest(), payload)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives below ``folder``; their stored index."""
    pages = pages.select("page_id", "url", "html")
    # By digest too: pages repeated with the same identifier can have different payloads.
    planned = (pages.withColumn("digest", F.sha2("html", 256))
               .join(materialize(_revisits(pages), "revisits"), ["page_id", "digest"], "left").drop("digest")
               # Identifiers travel as text, as pandas would turn large ones beside a null into floating point.
               .withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")}))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, out, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        try:
            for batch in batches:
                index = []
                for page_id, url, html, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to"))):
                    page_id, refers_to = (None if x is None else int(x) for x in (page_id, refers_to))
                    data, digest = record(page_id, url, html, refers_to)
                    packed = gzip.compress(data, 6, mtime=0)
                    out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                    out.write(packed)
                    index.append((name, offset, len(packed), page_id, url, digest))
                    offset += len(packed)
                yield _frame(index, INDEX_SCHEMA)
        finally:
            if out:
                out.close()

    return materialize(planned.mapInPandas(write, INDEX_SCHEMA), "archive_index")


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    kinds = dict(c.split() for c in schema.split(", "))
    return pd.DataFrame(rows, columns=list(kinds), dtype=object).astype({c: "Int64" for c, kind in kinds.items() if kind == "bigint"})


def joined_ranges(rows: list[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """Group sorted (file, offset, length) into runs that are read at once."""
    run: list[tuple[str, int, int]] = []
    for row in rows:
        if run:
            file, offset, length = run[-1]
            if row[0] != file or row[1] - offset - length > LARGEST_GAP or row[1] + row[2] - run[0][1] > LARGEST_READ:
                yield run
                run = []
        run.append(row)
    if run:
        yield run


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records that ``index`` (any selection of its rows) names."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for run in joined_ranges(list(zip(batch["file"], batch["offset"].tolist(), batch["length"].tolist()))):
                first, last = run[0], run[-1]
                with store.open_input_file(f"{root}/{first[0]}") as file:
                    data = file.read_at(last[1] + last[2] - first[1], first[1])
                records = [parse(zlib.decompress(data[o - first[1]:o - first[1] + n], wbits=31)) for _, o, n in run]
                yield _frame(records if with_payload else [(*r[:-1], None) for r in records], RECORD_SCHEMA)

    # Index rows are small, so tasks are counted by the archive bytes that they will read.
    stored = index.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    ranges = index.select("file", "offset", "length").repartitionByRange(stored // BYTES_PER_TASK + 1, "file", "offset")
    return ranges.sortWithinPartitions("file", "offset").mapInPandas(read, RECORD_SCHEMA)


def web_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every stored page, then read all archives back through the index."""
    folder = new_work_dir(spark, "archives")
    index = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_records(index, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
