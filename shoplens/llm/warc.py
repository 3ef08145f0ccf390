"""Write captured pages as WARC archives, and index archives in one global order.

Pages with equal payloads of at least ``REVISIT_BYTES`` are stored once: the one with the
largest id is a response, the others are revisits that refer to it.  Smaller payloads are always stored.

An archive is read as one run of captures, sorted by URL key and time.  Runs are cut at common
key borders, and each range merges its parts of all runs with a loser tree, so the ranges
follow each other in one global order: every URL's captures stand together, by time.

A null or blank URL becomes a name made from the page's id, a null payload is empty, and a null capture
time stands for the start of 1970.  Rows without an id can't be named in an archive and are left out.  Rows that
repeat an id are archived each on its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.scratch import scratch_folder, scratch_tables

REVISIT_BYTES = 1000
#: Records in one archive file; readers hold a file in memory.
FILE_RECORDS = 1000

_EOL = "\r\n"
_GAP = "\r\n\r\n"
_ID = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "url_key string, captured_at string, archive string, offset long"
)
ORDER = ("url_key", "captured_at", "page_id")


def _records(pages: DataFrame) -> Column:
    """Each page as the text of a WARC record, without the gap that ends it."""
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_EOL}Content-Type: text/html; charset=UTF-8{_EOL}Content-Length: "), F.octet_length("payload").cast("string"),
        F.lit(_GAP))
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    lines = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit(f"<{_ID}"), F.col("id").cast("string"), F.lit(">"))),
        ("WARC-Refers-To", F.concat(F.lit(f"<{_ID}"), F.col("refers_to").cast("string"), F.lit(">"))),
        ("WARC-Profile", F.when(revisit, _PROFILE)),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Date", F.date_format(F.to_utc_timestamp("captured", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1("payload"))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    # A null value leaves its line out.
    return F.concat(F.concat_ws(_EOL, F.lit("WARC/1.1"), *(F.concat(F.lit(f"{name}: "), value) for name, value in lines)), F.lit(_GAP), block)


def write_archives(
    pages: DataFrame, folder: str, *, page_id: str = "page_id", url: str = "url", html: str = "html", captured: Column | None = None,
) -> None:
    """Write one record per page into the archives of a new folder."""
    uri = F.regexp_replace(F.trim(url), r"[\x00-\x20\x7F]", "_")
    rows = pages.where(F.col(page_id).isNotNull()).select(
        F.col(page_id).cast("long").alias("id"), F.coalesce(html, F.lit("")).alias("payload"),
        F.coalesce(F.nullif(uri, F.lit("")), F.concat(F.lit(_ID), F.col(page_id).cast("string"))).alias("url"),
        F.coalesce(captured if captured is not None else F.lit(None).cast("timestamp"), F.timestamp_seconds(F.lit(0))).alias("captured"),
    )
    with scratch_tables(pages.sparkSession, "warc-payloads") as keep:
        # Written first, so that the join below knows its size: payloads move only if this table is too large to share.
        stored = keep(
            rows.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy(F.sha2("payload", 256).alias("sha"))
            .agg(F.max("id").alias("stored"), F.count("*").alias("n")).where("n > 1").select("sha", "stored"))
        rows = rows.join(stored, F.sha2("payload", 256) == stored.sha, "left").withColumn(
            "refers_to", F.expr("if(id < stored, stored, null)"))
        rows.select(_records(rows).alias("value")).write.option("lineSep", _GAP).option("maxRecordsPerFile", FILE_RECORDS).text(folder)


def url_key(url: str) -> str:
    """A URL as a key under which a site's pages sort together: the host from its end, then the rest."""
    try:
        parts = urlsplit(url)
        host, port = (parts.hostname or ""), parts.port
    except ValueError:
        return url
    if not host:
        return url
    key = ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + (parts.path or "/")
    return f"{key}?{parts.query}" if parts.query else key


def parse_archive(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, headers, block) of each record."""
    at = 0
    while at < len(data):
        head = data.index(_GAP.encode(), at)
        version, *lines = data[at:head].decode().split(_EOL)
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        begin = head + len(_GAP)
        end = begin + int(headers["content-length"])
        yield at, headers, data[begin:end]
        at = end + len(_GAP)


def _run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The captures of each archive, in order."""
    for batch in batches:
        for path, data in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
            rows = []
            for offset, headers, block in parse_archive(data.as_py()):
                http, _, payload = block.partition(_GAP.encode())
                if headers["warc-type"] == "response":
                    size, digest, refers_to = len(payload), hashlib.sha1(payload).hexdigest(), None
                else:
                    size = int(http.lower().rpartition(b"content-length:")[2])
                    digest = headers["warc-payload-digest"].removeprefix("sha1:")
                    refers_to = int(headers["warc-refers-to"].strip("<>").removeprefix(_ID))
                rows.append((
                    url_key(headers["warc-target-uri"]), headers["warc-date"], int(headers["warc-record-id"].strip("<>").removeprefix(_ID)),
                    size, digest, headers["warc-type"], refers_to, path, offset))
            rows.sort(key=lambda row: (row[:3], row[-1]))
            names = (*ORDER, "payload_bytes", "payload_digest", "record_type", "refers_to", "archive", "offset")
            table = pa.Table.from_pylist([dict(zip(names, row, strict=True)) | {"place": k} for k, row in enumerate(rows)], _schema())
            yield from table.to_batches()


def _schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in INDEX.split(", "))] + [("place", pa.int64())])


def merge_runs(runs: list[list]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs with a loser tree; yields (run, position) in the order of their items.

    Each inner node keeps the run that lost there, so after a run moves on, only the
    nodes above it are played again.  Equal items come in the order of their runs.
    """
    k = len(runs)
    at = [0] * k
    heads = [(0, run[0], n) if run else (1, None, n) for n, run in enumerate(runs)]  # runs that have ended come last
    tree: list[int | None] = [None] * max(k, 1)
    for n in range(k):
        winner, node = n, (n + k) // 2
        while node and tree[node] is not None:
            if heads[tree[node]] < heads[winner]:
                tree[node], winner = winner, tree[node]
            node //= 2
        tree[node] = winner
    while k and not heads[winner := tree[0]][0]:
        yield winner, at[winner]
        at[winner] += 1
        heads[winner] = (0, runs[winner][at[winner]], winner) if at[winner] < len(runs[winner]) else (1, None, winner)
        node = (winner + k) // 2
        while node:
            if heads[tree[node]] < heads[winner]:
                tree[node], winner = winner, tree[node]
            node //= 2
        tree[0] = winner


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One range of keys: its rows arrive run by run and leave in global order."""
    parts = list(batches)
    if not parts:
        return
    table = pa.Table.from_batches(parts).combine_chunks()
    keys = list(zip(*(table.column(c).to_pylist() for c in ORDER), strict=True))
    names = table.column("archive").to_pylist()
    starts = [n for n in range(len(names)) if not n or names[n] != names[n - 1]]
    runs = [keys[a:b] for a, b in zip(starts, [*starts[1:], len(names)], strict=True)]
    order = [starts[run] + place for run, place in merge_runs(runs)]
    yield from table.drop_columns("place").take(pa.array(order, pa.int64())).to_batches()


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """All captures of a folder of archives, ordered by URL key, time and page id across the whole result."""
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    with scratch_tables(spark, "capture-runs") as keep:
        runs = keep(files.mapInArrow(_run, f"{INDEX}, place long"))
        ranges = runs.repartitionByRange(*ORDER).sortWithinPartitions("archive", "place")
        return ranges.mapInArrow(_merge, INDEX).checkpoint()


def archived_captures(pages: DataFrame, **columns) -> DataFrame:
    """Archive the pages in a folder of their own, read the archives back and index them."""
    with scratch_folder(pages.sparkSession, "warc") as folder:
        write_archives(pages, f"{folder}/archives", **columns)
        return capture_index(pages.sparkSession, f"{folder}/archives")
