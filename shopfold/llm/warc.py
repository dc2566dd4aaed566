"""WARC archives: writing pages as records, and reading archives in splits.

A reader that starts in the middle of an archive cannot tell the start of a
record from the same bytes inside a payload. Every task therefore notes, for each
place that looks like a record, where its successor would start. Only records
that this chain reaches from the start of the file are real.
"""

from __future__ import annotations

import hashlib
from base64 import b32encode
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfold.llm.common import staged

MAGIC, GAP = "WARC/1.1\r\n", "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELDS = "record_type string, record_id string, refers_to string, target_uri string, payload_digest string, payload_bytes long"
_PLACES = "file string, split long, at long, next long"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 digest: every ten hex digits give eight."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    date: str = "2024-01-01T00:00:00Z", revisit_from: int = 0,
) -> None:
    """Write one record per row below ``path``, uncompressed so that readers can split the files.

    Of rows with equal payloads of at least ``revisit_from`` bytes, the smallest id
    keeps the payload as a response; the others become revisit records that name it.
    Null payloads count as empty; a null or repeated id is written like any other;
    other columns are ignored; an empty table gives an archive without records.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("order"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": base32_sha1(F.col("payload")), "size": F.octet_length("payload").cast("long")})
    digests = staged(rows.select("order", "id", "digest", "size"), "payload-digests")
    shared = digests.where(F.col("size") >= revisit_from).groupBy("digest").agg(F.min("order").alias("first"), F.count("*").alias("n"))
    revisits = digests.join(shared.where("n > 1"), "digest").where("order > first").select("id", "digest", F.col("first").cast("string").alias("first"))
    # Written first, so that Spark knows its size and broadcasts it only when small.
    rows = rows.join(staged(revisits.distinct(), "revisits"), ["id", "digest"], "left")
    again = F.col("first").isNotNull()

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", F.col("size").cast("string")), F.lit("\r\n"))
    block = F.when(again, http).otherwise(F.concat(http, "payload"))
    record = F.concat(
        F.lit(MAGIC),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce("id", F.lit("")), F.lit(">"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), "first", F.lit(">"))),
        line("WARC-Profile", F.when(again, _PROFILE)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    rows.select(record.alias("value")).write.option("lineSep", GAP).text(path)


def _parts(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut before everything that looks like a record, with file and split."""
    lines = spark.read.option("lineSep", GAP + MAGIC).text(path)
    return lines.select(
        F.col("value").cast("binary").alias("value"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
    )


def _numbered(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[str, int, int, int, bytes]]:
    """(file, split, place, size, part) with places counted from the first part of the split."""
    before, place = None, 0
    for frame in frames:
        for value, file, split in zip(frame["value"], frame["file"], frame["split"]):
            if (file, split) != before:
                before, place = (file, split), 0
                if split == 0:  # the file's first part has its magic inside and no gap before it
                    yield file, split, -len(GAP), len(value) + len(GAP), value.removeprefix(MAGIC.encode()) if value.startswith(MAGIC.encode()) else b""
                    place = len(value)
                    continue
            size = len(GAP) + len(MAGIC) + len(value)
            yield file, split, place, size, value
            place += size


def payload_of(content_type: str, block: bytes) -> bytes:
    """The block without its HTTP header, if it has one."""
    return block.partition(GAP.encode())[2] if content_type.startswith("application/http") else block


def _digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _parse(part: bytes) -> tuple[int, bool, dict] | None:
    """Length from the magic to the successor, whether the part holds the whole block, and the fields; None if it isn't a record."""
    head, found, block = part.partition(GAP.encode())
    lines = (x.partition(b":") for x in head.split(b"\r\n"))
    fields = {name.strip().lower(): value.strip().decode("utf-8", "replace") for name, colon, value in lines if colon}
    length = fields.get(b"content-length", "")
    if not found or not (length.isascii() and length.isdigit()) or b"warc-type" not in fields:
        return None
    length, kind = int(length), fields[b"warc-type"]
    record = {
        "record_type": kind, "record_id": fields.get(b"warc-record-id"), "refers_to": fields.get(b"warc-refers-to"),
        "target_uri": fields.get(b"warc-target-uri"), "content_type": fields.get(b"content-type", ""),
    }
    whole = len(block) >= length
    if whole:
        record |= _payload(kind, record["content_type"], block[:length], fields.get(b"warc-payload-digest", ""))
    return len(MAGIC) + len(head) + len(GAP) + length + len(GAP), whole, record


def _payload(kind: str, content_type: str, block: bytes, stated: str) -> dict:
    """Size and digest of the payload; a revisit only states those of the payload it repeats."""
    if kind == "revisit":
        http = dict(x.lower().split(b":", 1) for x in block.split(b"\r\n") if b":" in x)
        size = http.get(b"content-length", b"").strip()
        return {"payload_digest": stated.removeprefix("sha1:") or None, "payload_bytes": int(size) if size.isdigit() else None}
    payload = payload_of(content_type, block)
    return {"payload_digest": _digest(payload), "payload_bytes": len(payload)}


def _candidates(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Everything that looks like a record, with its successor and its way out of the split."""
    names = ["file", "split", "at", "size", "next", "whole", "record_type", "record_id", "refers_to", "target_uri", "content_type", "payload_digest", "payload_bytes"]

    def table(rows: list[dict]) -> pd.DataFrame:
        out = {}
        for row in reversed(rows):
            out[row["at"]] = row["exit"] = out.get(row["next"], row["next"]) if row["next"] is not None else None
        frame = pd.DataFrame(rows, columns=[*names, "exit"], dtype=object)
        return frame.astype({"next": "Int64", "exit": "Int64", "payload_bytes": "Int64"})

    rows: list[dict] = []
    for file, split, place, size, part in _numbered(frames):
        if rows and (rows[0]["file"], rows[0]["split"]) != (file, split):
            yield table(rows)
            rows = []
        at = place + len(GAP)
        row = {"file": file, "split": split, "at": at, "size": size, "next": None, "whole": False}
        if parsed := _parse(part):
            row |= {"next": at + parsed[0], "whole": parsed[1], **parsed[2]}
        rows.append(row)
    if rows:
        yield table(rows)


def _follow(frame: pd.DataFrame) -> pd.DataFrame:
    """Keep the records of one split that the chain from its entry runs through."""
    frame = frame.sort_values("at", ignore_index=True)
    at, following = frame["at"].to_numpy(), frame["next"].to_numpy()
    keep, wanted = np.zeros(len(frame), dtype=bool), frame["entry"].iloc[0]
    while (k := np.searchsorted(at, wanted)) < len(at) and at[k] == wanted:
        keep[k], wanted = True, following[k]
    return frame.loc[keep, ["file", "split", "at", "next"]]


def _reached(places: DataFrame) -> DataFrame:
    """(file, at): where the chain from each file's start enters its splits, by pointer jumping."""
    jumps = staged(places.select("file", "at", F.col("exit").alias("to")), "jumps")
    reached = jumps.where("at = 0").select("file", "at")
    while not jumps.isEmpty():
        landed = reached.join(jumps, ["file", "at"]).select("file", F.col("to").alias("at"))
        reached = staged(reached.union(landed).distinct(), "reached")
        onward = jumps.select("file", F.col("at").alias("to"), F.col("to").alias("further"))
        jumps = staged(jumps.join(onward, ["file", "to"]).select("file", "at", F.col("further").alias("to")), "jumps")
    return reached


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Index the records of all WARC 1.1 archives below ``path``.

    Returns file, at (byte offset), record_type, record_id, refers_to, target_uri,
    payload_digest (base32 SHA-1) and payload_bytes. Both describe the payload itself,
    or for a revisit the payload that it repeats. Files are read in splits; bytes
    inside a payload that look like a record are never taken for one. Fields that a record lacks are null.
    """
    fields = _FIELDS + ", content_type string, exit long"
    found = staged(_parts(spark, path).mapInPandas(_candidates, f"{_PLACES}, size long, whole boolean, {fields}"), "candidates")
    order = Window.partitionBy("file").orderBy("split")
    base = F.coalesce(F.sum("bytes").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bases = found.groupBy("file", "split").agg(F.sum("size").alias("bytes")).select("file", "split", base.alias("base"))
    # The gap that a file's first part lacks is counted in its size and in nothing else.
    lead = F.when(F.col("base") > 0, F.col("base") - len(GAP)).otherwise(0)
    placed = found.join(bases, ["file", "split"])
    placed = placed.withColumns({c: F.col(c) + lead for c in ("at", "next", "exit")}).where("next is not null")
    entries = _reached(placed).withColumnRenamed("at", "entry")
    doors = placed.join(entries, [placed["file"] == entries["file"], placed["at"] == entries["entry"]], "left_semi").select("file", "split", F.col("at").alias("entry"))
    chains = placed.select("file", "split", "at", "next").join(doors, ["file", "split"])
    real = chains.groupBy("file", "split").applyInPandas(_follow, _PLACES).select("file", "at")
    records = staged(placed.join(real, ["file", "at"]), "records")
    columns = ["file", "at", *[x.split()[0] for x in _FIELDS.split(", ")]]
    cut = records.where(~F.col("whole"))
    if cut.isEmpty():
        return records.select(*columns)
    return records.where("whole").select(*columns).union(_joined(spark, path, cut).select(*columns))


def _holders(places: DataFrame, records: DataFrame) -> DataFrame:
    """(file, start, at): the record of ``records`` (file, at, next) that holds each place (file, split, start).

    The latest record that starts at or before a place is carried along its split,
    and from one split into the next. Places outside the records are left out.
    """
    starts = records.select("file", F.col("at").alias("start"), F.struct("at", "next").alias("record"))
    marked = places.join(starts, ["file", "start"], "left")
    latest = F.max("record").over(Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    carried = marked.groupBy("file", "split").agg(F.max("record").alias("record")).select("file", "split", latest.alias("carried"))
    within = F.max("record").over(Window.partitionBy("file", "split").orderBy("start").rowsBetween(Window.unboundedPreceding, 0))
    held = marked.select("file", "split", "start", within.alias("record")).join(carried, ["file", "split"])
    held = held.select("file", "start", F.coalesce("record", "carried").alias("record"))
    return held.where("start < record.next").select("file", "start", "record.at")


def _joined(spark: SparkSession, path: str, cut: DataFrame) -> DataFrame:
    """Payload size and digest of records whose payload holds what looks like records.

    Reads the files of these records again and puts their parts together.
    """

    def parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in _numbered(frames):
            yield pd.DataFrame([row], columns=["file", "split", "place", "size", "part"])

    files = cut.select("file").distinct()
    pieces = staged(_parts(spark, path).mapInPandas(parts, "file string, split long, place long, size long, part binary").join(files, "file", "left_semi"), "parts")
    order = Window.partitionBy("file").orderBy("split")
    base = F.coalesce(F.sum("bytes").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bases = pieces.groupBy("file", "split").agg(F.sum("size").alias("bytes")).select("file", "split", base.alias("base"))
    start = F.col("place") + len(GAP) + F.when(F.col("base") > 0, F.col("base") - len(GAP)).otherwise(0)
    pieces = pieces.join(bases, ["file", "split"]).select("file", "split", start.alias("start"), "part")
    holders = staged(_holders(pieces.select("file", "split", "start"), cut), "holders")
    held = pieces.drop("split").join(holders, ["file", "start"]).join(cut, ["file", "at"])
    whole = held.groupBy(*cut.columns).agg(F.sort_array(F.collect_list(F.struct("start", "part"))).alias("parts"))

    @F.pandas_udf("payload_digest string, payload_bytes long")
    def describe(parts: pd.Series, lengths: pd.Series, kinds: pd.Series, types: pd.Series) -> pd.DataFrame:
        rows = []
        for pieces, length, kind, content_type in zip(parts, lengths, kinds, types):
            record = (GAP + MAGIC).encode().join(bytes(p) for p in pieces)
            head, _, block = record.partition(GAP.encode())
            block = block[: length - len(MAGIC) - len(head) - 2 * len(GAP)]
            rows.append(_payload(kind, content_type, block, ""))
        return pd.DataFrame(rows, columns=["payload_digest", "payload_bytes"])

    described = describe(F.col("parts.part"), F.col("next") - F.col("at"), "record_type", "content_type")
    return whole.withColumn("found", described).withColumns({"payload_digest": F.col("found.payload_digest"), "payload_bytes": F.col("found.payload_bytes")})
