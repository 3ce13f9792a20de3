"""Web archives (WARC): pages written as records, and records read back from large files in parallel.

A record says how long it is, so records form a chain from the start of a file. Tasks that read a
file's middle cannot know where the chain passes: the mark that opens a record may just as well stand
inside a page. Every mark is therefore a candidate with the place of its successor. Within a block of
a file the links are followed at once; across blocks, pointer jumping from the file's start finds
those that are reached, in a number of passes that grows with the logarithm of the blocks. Marks
that are not reached are content.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sojourn.llm.stored import store

MARK = "WARC/1."
#: Repeated payloads that are broadcast at most; more are joined by a shuffle.
BROADCAST_ROWS = 500_000

_LINE, _BLANK = "\r\n", "\r\n\r\n"
# A line that starts with the mark: a header cannot hold one, a page can.
_CUT = _LINE + MARK
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """SHA-1 of binary data in upper-case base32, as archives write it."""
    digits = F.sha1(data)
    # Five hexadecimal digits make four of base 32.
    parts = [F.lpad(F.conv(F.substring(digits, 1 + i, 5), 16, 32), 4, "0") for i in range(0, 40, 5)]
    return F.translate(
        F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _repeated_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """(digest, first_id) of payloads that several pages share; broadcast if they are few."""
    repeated = store(
        pages.where(F.octet_length("payload") >= min_bytes)
        .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages"))
        .where("pages > 1 and first_id is not null").drop("pages"),
        "repeated-payloads",
    )
    return F.broadcast(repeated) if repeated.count() <= BROADCAST_ROWS else repeated


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write pages(page_id, url, html) as the WARC files of a new folder, one record per row.

    Of equal payloads of at least min_bytes, that with the smallest page_id is a response; the others
    become revisits, which name it and carry no payload. Null html is an empty payload. Rows without
    page_id are written without one in their record id. Rows that repeat the smallest page_id are
    responses as well. Further columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "digest", base32_sha1(F.col("payload").cast("binary"))
    )
    rows = rows.join(_repeated_payloads(rows, min_bytes), "digest", "left")
    revisit = (F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
               & (F.octet_length("payload") >= min_bytes))
    address = F.col("url")
    for sign, code in (("\r", "%0D"), ("\n", "%0A"), (" ", "%20")):
        address = F.replace(address, F.lit(sign), F.lit(code))
    named = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")),
                                  F.lit(">"))
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"), F.lit(_BLANK),
    )
    content = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": named(F.col("page_id")),
        "WARC-Date": F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": address,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Refers-To": F.when(revisit, named(F.col("first_id"))),
        "WARC-Profile": F.when(revisit, _PROFILE),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(content).cast("string"),
    }
    # A field without a value is null and left out by concat_ws.
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    record = F.concat_ws(_LINE, F.lit(f"{MARK}1"), *lines)
    # Two line ends close every record, so they serve as the writer's line separator.
    rows.select(F.concat(record, F.lit(_BLANK), content)).write.option("lineSep", _BLANK).text(path)


def page_named(name: Column) -> Column:
    """page_id from the name that write_archives gives a page's record."""
    return F.regexp_extract(name, "<urn:page:(-?[0-9]+)>", 1).try_cast("long")


def _field(head: Column, name: str) -> Column:
    return F.nullif(F.regexp_extract(head, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def _behind_mark(part: Column) -> Column:
    """The part without its mark, which only the first part of a file still has."""
    return F.when(part.startswith(MARK), F.substring(part, F.lit(len(MARK) + 1), F.length(part))
                  ).otherwise(part)


def _described(part: Column) -> dict[str, Column]:
    """What a record's text says about it and its payload."""
    raw = _behind_mark(part)
    head = F.substring_index(raw, _BLANK, 1)
    body = F.substring(raw.cast("binary"), F.octet_length(head) + 5, F.length(raw.cast("binary")))
    length = _field(head, "Content-Length").try_cast("long")
    content = F.substring(body, F.lit(1), length.cast("int"))
    http = F.substring_index(content.cast("string"), _BLANK, 1)
    is_http = F.coalesce(_field(head, "Content-Type").startswith("application/http"), F.lit(False))
    payload = F.when(is_http, F.substring(content, F.octet_length(http) + 5, F.length(content)))
    payload = F.coalesce(payload, content)
    return {
        "record_type": _field(head, "WARC-Type"), "record_id": _field(head, "WARC-Record-ID"),
        "target_uri": _field(head, "WARC-Target-URI"), "refers_to": _field(head, "WARC-Refers-To"),
        "payload_digest": F.regexp_replace(_field(head, "WARC-Payload-Digest"), "^sha1:", ""),
        "http_length": F.when(is_http, _field(http, "Content-Length").try_cast("long")),
        "payload_bytes": F.length(payload).cast("long"), "payload_sha1": base32_sha1(payload),
        "payload": payload,
    }


def _exits(links: pa.Table) -> pa.Table:
    """The place outside the block to which each candidate's chain leads."""
    start, leads = links["start"].to_numpy(), links["next"].to_numpy().copy()
    index = {int(s): i for i, s in enumerate(start)}
    for i in np.argsort(-start):  # successors lie behind, so theirs are known
        behind = index.get(int(leads[i]))
        if behind is not None:
            leads[i] = leads[behind]
    return links.select(["path", "block", "start"]).append_column("next", pa.array(leads, pa.int64()))


def _owners(parts: pa.Table) -> pa.Table:
    """For each part of a block, the end of the record it belongs to and whether it opens it."""
    parts = parts.sort_by("start")
    start, leads = parts["start"].to_numpy(), parts["next"].fill_null(-1).to_numpy()
    index = {int(s): i for i, s in enumerate(start)}
    entry = parts["entry"][0].as_py()
    opens = np.zeros(len(start), dtype=bool)
    at = index.get(entry)
    while at is not None and leads[at] >= 0:
        opens[at] = True
        at = index.get(int(leads[at]))
    ends = np.full(len(start), -1 if entry is None else entry)
    last = np.maximum.accumulate(np.where(opens, np.arange(len(start)), -1))
    ends[last >= 0] = leads[last[last >= 0]]
    kept = (start >= 0) & (ends > start)
    return pa.table({
        "path": parts["path"].filter(pa.array(kept)), "place": parts["place"].filter(pa.array(kept)),
        "start": pa.array(start[kept], pa.int64()), "end": pa.array(ends[kept], pa.int64()),
        "opens": pa.array(opens[kept]),
    })


def _reached(links: DataFrame) -> DataFrame:
    """(path, start) of the first candidate of each block that the chain from a file's start meets."""
    file_start = links.where("start = 0").select("path", "start")
    targets = links.select("path", F.col("next").alias("start")).union(file_start).distinct()
    hops = store(links.join(targets, ["path", "start"], "left_semi").select("path", "start", "next"),
                 "hops")
    candidates, reached = hops.select("path", "start"), file_start
    while not hops.isEmpty():
        further = reached.join(hops, ["path", "start"]).select("path", F.col("next").alias("start"))
        reached = store(
            reached.union(further.join(candidates, ["path", "start"], "left_semi")).distinct(),
            "reached",
        )
        beyond = hops.select("path", F.col("start").alias("next"), F.col("next").alias("beyond"))
        hops = store(
            hops.join(beyond, ["path", "next"]).select("path", "start", F.col("beyond").alias("next")),
            "hops",
        )
    return reached


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """The records of uncompressed WARC files, one row each, with payload as binary if asked for.

    Columns: path, start (the record's first byte), record_type, record_id, target_uri, refers_to,
    payload_digest (as the record states it), http_length (the page's length by its HTTP header),
    payload_bytes and payload_sha1 (of the payload that the record holds). Missing fields are null.
    Files without records give no rows; what follows a damaged record in a file cannot be reached.
    """
    raw = _behind_mark(F.col("value"))
    head = F.substring_index(raw, _BLANK, 1)
    complete = raw.rlike("^[01]\r\n") & (F.octet_length(raw) > F.octet_length(head))
    described = _described(F.col("value"))
    described.pop("payload")
    parts = store(
        spark.read.option("lineSep", _CUT).text(path).select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
            (F.octet_length("value") + len(_CUT)).cast("long").alias("size"),
            F.when(F.col("value").startswith(MARK), 0).otherwise(len(MARK)).alias("mark"),
            F.when(complete, F.octet_length(head) + _field(head, "Content-Length").try_cast("long")
                   + len(MARK) + 8).alias("record_size"),
            *(value.alias(name) for name, value in described.items()), F.col("value").alias("raw"),
        ),
        "archive-parts", compression="zstd",
    )
    # Parts follow each other in a block, blocks in a file; a record starts with its mark.
    in_block = Window.partitionBy("path", "block").orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1)
    by_block = Window.partitionBy("path").orderBy("block")
    blocks = parts.groupBy("path", "block").agg(F.sum("size").alias("block_size")).select(
        "path", "block",
        F.coalesce(F.sum("block_size").over(by_block.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("base"),
    )
    placed = (
        parts.select("path", "block", "place", "record_size", "mark",
                     F.coalesce(F.sum("size").over(in_block), F.lit(0)).alias("in_block"))
        .join(blocks, ["path", "block"])
        .withColumn("start", F.col("base") + F.col("in_block") - F.col("mark"))
        .select("path", "block", "place", "start", (F.col("start") + F.col("record_size")).alias("next"))
    )
    placed = store(placed, "archive-places")
    links = store(
        placed.where("next is not null and start >= 0").select("path", "block", "start", "next")
        .groupBy("path", "block")
        .applyInArrow(_exits, "path string, block long, start long, next long"),
        "archive-links",
    )
    entries = links.join(_reached(links), ["path", "start"]).groupBy("path", "block").agg(
        F.min("start").alias("entry"))
    # A block that lies within one record leads to the entry of a later block.
    entries = blocks.join(entries, ["path", "block"], "left").select(
        "path", "block",
        F.min("entry").over(by_block.rowsBetween(0, Window.unboundedFollowing)).alias("entry"))
    owned = store(
        placed.join(entries, ["path", "block"]).groupBy("path", "block").applyInArrow(
            _owners, "path string, place long, start long, end long, opens boolean"),
        "archive-owners",
    )
    divided = owned.where("not opens").select("path", "end").distinct()
    names = ["path", "start", *described]
    opening = owned.where("opens")
    if divided.isEmpty():  # no mark inside a record: what was read with it is right
        if not with_payload:
            return opening.select("place", "start").join(parts.drop("raw", "mark"), "place").select(names)
        texts = opening.select("place", "start").join(parts.select("path", "place", "raw"), "place")
        return texts.select("path", "start", *_aliased(_described(F.col("raw"))))
    whole = opening.join(divided, ["path", "end"], "left_anti").select("place", "start")
    pieces = owned.join(divided, ["path", "end"], "left_semi").join(
        parts.select("place", "raw"), "place")
    joined = pieces.groupBy("path", "end").agg(
        F.array_sort(F.collect_list(F.struct("start", "raw"))).alias("pieces"),
    ).select("path", F.col("pieces")[0]["start"].alias("start"),
             F.array_join(F.transform("pieces", lambda piece: piece.raw), _CUT).alias("raw"))
    if with_payload:
        texts = whole.join(parts.select("path", "place", "raw"), "place").select("path", "start", "raw")
        return texts.union(joined).select("path", "start", *_aliased(_described(F.col("raw"))))
    assembled = joined.select("path", "start", *_aliased(_described(F.col("raw")))).select(names)
    return whole.join(parts.drop("raw", "mark"), "place").select(names).union(assembled)


def _aliased(columns: dict[str, Column]) -> list[Column]:
    return [value.alias(name) for name, value in columns.items()]
