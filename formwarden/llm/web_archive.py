"""Web archives: captures written as WARC records, read back, and their histories merged.

Spark's text writer writes the archives: a record is a row, and the blank line
that ends a record is the line separator. Readers take each record by its
stated length. Of equal payloads only one is stored; the others are revisits
that refer to it.

Each archive read back is one run of captures, sorted by URL key and time and
cut at common boundaries. All runs' slices of one range are merged with a loser
tree, so that ranges in order give the history of every URL. Boundaries include
time and page, which splits even a single URL's captures over many ranges.

Defined results for odd input: a null payload is empty; a null URL has an empty
key; a null time or id comes before all others; repeated rows are captures of
their own; an empty table gives no archives and no rows.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formwarden.session import new_run_dir

RECORD_END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Shortest payload worth a revisit record.
REVISIT_BYTES = 1000
RECORDS_PER_ARCHIVE = 2000
#: Captures that one task merges, unless that makes more than MOST_RANGES ranges.
CAPTURES_PER_RANGE = 50_000
MOST_RANGES = 20_000
#: Keys sampled for each range, and so at most 1,000,000 in all.
KEYS_PER_RANGE = 50
#: Stands for a null id in archives.
NO_ID = -(2**63)
CAPTURE = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url_key string, captured string, archive string"


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels from the top down, then path and query, in lower case."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:
        return url.lower()
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}" if host else parts.path


def _head(*lines: Column | str) -> Column:
    parts = [x if isinstance(x, Column) else F.lit(x) for x in lines]
    return F.concat(*parts)


def _filled(pages: DataFrame) -> DataFrame:
    """The pages with values in place of null ids and times."""
    return pages.withColumns({"page_id": F.coalesce("page_id", F.lit(NO_ID)), "captured": F.coalesce("captured", F.lit(""))})


def warc_records(pages: DataFrame) -> DataFrame:
    """Rows of (page_id, url, html, captured) as rows of one text: a WARC record without its end."""
    html = F.coalesce("html", F.lit(""))
    rows = _filled(pages).select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20").alias("url"),
        html.alias("html"), F.octet_length(html).alias("size"), F.sha1(html).alias("digest"), "captured",
    )
    shared = rows.where(F.col("size") >= REVISIT_BYTES).groupBy("digest")
    shared = shared.agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    copies = shared.where("n > 1").drop("n")
    joined = rows.join(copies, "digest", "left")
    revisit = F.col("refers_to").isNotNull() & (F.col("refers_to") != F.col("page_id"))
    http = _head("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ", F.col("size").cast("string"), RECORD_END)
    return joined.select(
        _head(
            "WARC/1.1\r\nWARC-Type: ", F.when(revisit, "revisit").otherwise("response"),
            "\r\nWARC-Record-ID: <urn:page:", F.col("page_id").cast("string"),
            ">\r\nWARC-Date: ", F.col("captured"), "\r\nWARC-Target-URI: ", F.col("url"),
            "\r\nWARC-Payload-Digest: sha1:", F.col("digest"),
            F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {PROFILE}\r\nWARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))).otherwise(""),
            "\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: ",
            (F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))).cast("string"),
            RECORD_END, http, F.when(revisit, "").otherwise(F.col("html")),
        ).alias("value")
    )


def write_archives(pages: DataFrame, path: str) -> None:
    """Write the captures as compressed archives of a bounded number of records."""
    writer = warc_records(pages).write.option("lineSep", RECORD_END).option("maxRecordsPerFile", RECORDS_PER_ARCHIVE)
    writer.option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and content block of every record of a compressed archive."""
    with gzip.GzipFile(fileobj=io.BytesIO(archive)) as file:
        while first := file.readline():
            if not first.strip():
                continue
            fields = {}
            while (line := file.readline().rstrip(b"\r\n")):
                name, _, value = line.decode("utf-8").partition(":")
                fields[name.lower()] = value.strip()
            yield fields, file.read(int(fields["content-length"]))


def _capture(fields: dict[str, str], block: bytes, archive: str) -> tuple:
    """One row of the index; size and digest of a stored payload are taken from its bytes."""

    def page(name: str) -> int:
        return int(fields[name].strip("<>").rpartition(":")[2])

    head, _, payload = block.partition(RECORD_END.encode())
    key, time = url_key(fields["warc-target-uri"]), fields["warc-date"]
    if fields["warc-type"] == "revisit":
        size = int(head.rpartition(b":")[2])
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        return page("warc-record-id"), size, digest, "revisit", page("warc-refers-to"), key, time, archive
    digest = hashlib.sha1(payload).hexdigest()
    return page("warc-record-id"), len(payload), digest, "response", None, key, time, archive


def _order(capture: tuple) -> tuple:
    return capture[5], capture[6], capture[0]


class LoserTree:
    """Merges sorted runs. Each inner node keeps the loser of its match, so a new value is played once per level."""

    def __init__(self, runs: list[list[tuple]]):
        self.runs, self.at, self.size = runs, [0] * len(runs), len(runs)
        self.losers = [-1] * max(1, self.size)
        for run in range(self.size):
            self._play(run)

    def _before(self, a: int, b: int) -> bool:
        """Whether run a's next capture comes first; a finished run comes last."""
        if self.at[a] >= len(self.runs[a]):
            return False
        return self.at[b] >= len(self.runs[b]) or _order(self.runs[a][self.at[a]]) < _order(self.runs[b][self.at[b]])

    def _play(self, run: int) -> None:
        node = (run + self.size) // 2
        while node:
            if self.losers[node] < 0:
                self.losers[node] = run
                return
            if self._before(self.losers[node], run):
                self.losers[node], run = run, self.losers[node]
            node //= 2
        self.losers[0] = run

    def __iter__(self) -> Iterator[tuple]:
        while self.size and self.at[winner := self.losers[0]] < len(self.runs[winner]):
            yield self.runs[winner][self.at[winner]]
            self.at[winner] += 1
            self._play(winner)


def _boundaries(pages: DataFrame, ranges: int) -> list[tuple]:
    """Keys that part the captures into ranges of about equal size, from a sample by hash of bounded size."""
    if ranges == 1:
        return []
    parts = 1 << 40
    share = min(parts, parts * KEYS_PER_RANGE * ranges // max(1, pages.count()))
    mixed = F.pmod(F.xxhash64("page_id", "url", "captured"), F.lit(parts))
    sample = _filled(pages).where(mixed < share).select("url", "captured", "page_id")
    keys = sorted((url_key(r["url"]), r["captured"], r["page_id"]) for r in sample.collect())
    return [keys[i * len(keys) // ranges] for i in range(1, ranges)] if len(keys) >= ranges else []


def capture_history(pages: DataFrame) -> DataFrame:
    """Write archives of (page_id, url, html, captured), read them back and merge their index.

    Returns the captures with their range and place in it; by (range, place) they stand in the order of
    URL key and time.
    """
    spark = pages.sparkSession
    path = new_run_dir(spark, "archives")
    write_archives(pages, path)
    boundaries = _boundaries(pages, min(MOST_RANGES, max(1, pages.count() // CAPTURES_PER_RANGE)))

    def slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                archive = name.rpartition("/")[2]
                run = sorted((_capture(f, block, archive) for f, block in read_records(content)), key=_order)
                parts: dict[int, list] = {}
                for capture in run:
                    parts.setdefault(bisect_right(boundaries, _order(capture)), []).append(capture)
                if parts:
                    yield pd.DataFrame({"range": list(parts), "captures": list(parts.values())})

    def merge(slices_of_range: pd.DataFrame) -> pd.DataFrame:
        runs = [[tuple(c.values()) for c in run] for run in slices_of_range["captures"]]
        merged = pd.DataFrame(list(LoserTree(runs)), columns=[c.split()[0] for c in CAPTURE.split(", ")])
        merged["refers_to"] = merged["refers_to"].astype("Int64")
        return merged.assign(range=slices_of_range["range"].iloc[0], place=range(len(merged)))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    struct = ", ".join(":".join(c.split()) for c in CAPTURE.split(", "))
    runs = files.mapInPandas(slices, f"range int, captures array<struct<{struct}>>")
    history = runs.groupBy("range").applyInPandas(merge, f"{CAPTURE}, range int, place long")
    unknown = {"page_id": NO_ID, "refers_to": NO_ID, "captured": ""}
    return history.withColumns({name: F.nullif(name, F.lit(value)) for name, value in unknown.items()})
