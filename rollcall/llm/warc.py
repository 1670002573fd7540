"""Write pages as WARC (Web ARChive) files and read arbitrary WARC files in parallel.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Tasks
therefore only emit candidates, each with the offset of its successor. The real records are those
on the chain that starts at offset 0, and pointer jumping finds them in a logarithmic number of
steps, using arrays within each split and joins across splits. Payloads are never shuffled.

Tasks access files through ``pyarrow.fs``, which supports local, HDFS, S3, GCS and Azure paths.
"""

import base64
import hashlib
import math
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollcall.llm.steps import materialize, text_or_empty
from rollcall.llm.warc_format import Split, decode_record, encode_record, escape_uri
from rollcall.operators.sizing import broadcast_if_small
from rollcall.sources.files import create_empty_folder

SPLIT_BYTES = 4 * 2**20

_SPLITS_PER_TASK = 8

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_OFFSETS_TYPE = pa.list_(pa.int64())
_SCAN_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "offsets": _OFFSETS_TYPE,
        "successors": _OFFSETS_TYPE,
        "exits": _OFFSETS_TYPE,
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.string(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)
# Maps output columns to WARC header fields.
_HEADER_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": "page-id",
}


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe="/:@"))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_page_record(page: dict, date: str, compress: bool) -> bytes:
    payload = page["payload"]
    original = page["original"]
    is_revisit = original not in (
        None,
        {"page_id": page["page_id"], "url": page["url"]},
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["content"], page["page_id"], page["url"]),
        "WARC-Date": date,
        "WARC-Target-URI": escape_uri(page["url"] or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(page["content"], *original.values())
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    return encode_record(headers, block, compress)


def _write_file(folder, date, compress, batches) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages to a hidden temporary file, then rename it to its part file."""
    pages = (page for batch in batches for page in batch.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    fs, base_path = _resolve_path(folder)
    temp_path = f"{base_path}/_draft-{uuid.uuid4().hex}"
    n_records = 0
    with fs.open_output_stream(temp_path, compression=None, buffer_size=2**20) as file:
        for n_records, page in enumerate(chain([first_page], pages), 1):
            file.write(_encode_page_record(page, date, compress))
    suffix = "warc.gz" if compress else "warc"
    fs.move(
        temp_path, f"{base_path}/part-{TaskContext.get().partitionId():05d}.{suffix}"
    )
    yield pa.record_batch({"n_records": [n_records]})


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_from: int = 0,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> int:
    """Write one WARC record per row to a new folder and return the record count.

    ``pages`` has ``page_id``, ``url`` and ``html``. The payload is the UTF-8 encoded HTML, with no
    size limit, or empty if the HTML is null. Identical payloads of at least ``revisit_from`` bytes
    are deduplicated: the page with the largest id is a ``response`` and the others are ``revisit``
    records that refer to it. Ties are broken by URL, and nulls rank lowest. Duplicate rows produce
    identical records. A null or empty URL becomes ``about:blank``, other columns are ignored, and
    empty input produces an empty folder.
    """
    folder = create_empty_folder(pages.sparkSession, folder)
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    originals = materialize(
        hashed_pages.where(F.length("payload") >= revisit_from)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("n_pages"),
        )
        .where("n_pages > 1")
        .drop("n_pages")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    record_counts = hashed_pages.join(
        broadcast_if_small(originals), "content", "left"
    ).mapInArrow(partial(_write_file, folder, date, compress), "n_records long")
    return record_counts.select(F.sum("n_records")).first()[0] or 0


def _successor_indices(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return each candidate's successor index in the split, or its own index if there is none."""
    indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    return np.where(offsets[indices] == successors, indices, np.arange(len(offsets)))


def _scan_splits(batches) -> Iterator[pa.RecordBatch]:
    """Yield each split's candidate offsets, their successors and the exit offset of each chain."""
    for split in (row for batch in batches for row in batch.to_pylist()):
        fs, path = _resolve_path(split["path"])
        with fs.open_input_file(path) as file:
            candidates = list(Split(file, split["start"], split["stop"]).candidates())
        offsets, successors = np.array(candidates, np.int64).reshape(-1, 2).T
        pointers = _successor_indices(offsets, successors)
        for _ in range(len(offsets).bit_length()):
            pointers = pointers[pointers]
        links = {
            "offsets": offsets,
            "successors": successors,
            "exits": successors[pointers],
        }
        yield pa.RecordBatch.from_pylist([split | links], _SCAN_SCHEMA)


def _find_entry_offsets(
    scanned_splits: DataFrame, split_bytes: int, max_splits: int
) -> DataFrame:
    """Return the ``entry`` offset of each split reachable from the start of its file."""
    links = scanned_splits.select("path", F.inline(F.arrays_zip("offsets", "exits")))
    links = links.toDF("path", "offset", "target")
    reachable = scanned_splits.where("start = 0").select(
        "path", F.col("start").alias("offset")
    )
    targets = scanned_splits.select(
        "path", F.explode(F.array_distinct("exits")).alias("offset")
    )
    pointers = links.join(targets.union(reachable), ["path", "offset"], "semi")
    for _ in range((max_splits - 1).bit_length()):
        pointers = materialize(pointers)
        newly_reachable = pointers.join(reachable, ["path", "offset"], "semi").select(
            "path", "target"
        )
        reachable = materialize(reachable.union(newly_reachable))
        next_hops = pointers.toDF("path", "target", "beyond")
        pointers = pointers.join(next_hops, ["path", "target"]).select(
            "path", "offset", F.col("beyond").alias("target")
        )
    split_start = (F.col("offset") - F.col("offset") % split_bytes).alias("start")
    return reachable.groupBy("path", split_start).agg(F.min("offset").alias("entry"))


def _read_split_records(split: dict, reader: Split) -> Iterator[dict]:
    offsets, successors = (
        np.array(split[name], np.int64) for name in ("offsets", "successors")
    )
    pointers = _successor_indices(offsets, successors)
    is_reachable = offsets == split["entry"]
    for _ in range(len(offsets).bit_length()):
        is_reachable[pointers[is_reachable]] = True
        pointers = pointers[pointers]
    end = split["entry"]
    for offset, end in zip(
        offsets[is_reachable].tolist(), successors[is_reachable].tolist()
    ):
        headers, payload = decode_record(reader.read(offset, end))
        columns = {column: headers.get(name) for column, name in _HEADER_FIELDS.items()}
        yield columns | {
            "offset": offset,
            "payload": payload,
            "payload_digest": _digest(payload),
        }
    if end < split["stop"]:
        yield {"offset": end, "record_type": "unreadable"}


def _read_splits(batches) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        fs, path = _resolve_path(split["path"])
        with fs.open_input_file(path) as file:
            records = _read_split_records(
                split, Split(file, split["start"], split["stop"])
            )
            rows = [record | {"path": split["path"]} for record in records]
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the WARC files at ``path``, either uncompressed or compressed per record.

    Each record has ``path``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``url``,
    ``date``, ``page_id``, ``payload`` and the base32 SHA-1 ``payload_digest`` of the bytes read.
    Missing fields are null. If a file is corrupt or truncated, one row of type ``unreadable`` marks
    the offset and the rest of the file is skipped. Empty files and folders return no rows.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length")
        .where("length > 0")
    )
    n_splits = F.ceil(F.col("length") / split_bytes)
    total_splits, max_splits = files.select(F.sum(n_splits), F.max(n_splits)).first()
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = max(n_cores, math.ceil((total_splits or 0) / _SPLITS_PER_TASK))

    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes)))
    splits = files.withColumn("start", starts).select(
        "path", "start", F.least(F.col("start") + split_bytes, "length").alias("stop")
    )
    scanned_splits = splits.repartition(n_tasks).mapInArrow(
        _scan_splits, from_arrow_schema(_SCAN_SCHEMA)
    )
    scanned_splits = materialize(scanned_splits)
    reachable_splits = scanned_splits.join(
        _find_entry_offsets(scanned_splits, split_bytes, max_splits or 1),
        ["path", "start"],
    )
    records = reachable_splits.repartition(n_tasks).mapInArrow(
        _read_splits, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def describe_captures(records: DataFrame) -> DataFrame:
    """Return each capture's payload size and digest, resolving revisits to their responses.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` (the original page id, for revisits) and ``url``. A revisit with no matching
    response in ``records`` has null ``payload_bytes``, ``payload_digest`` and ``refers_to``.
    """
    records_with_size = records.withColumn(
        "payload_bytes", F.length("payload").cast("long")
    )
    captures = materialize(
        records_with_size.where("record_type IN ('response', 'revisit')").drop(
            "payload"
        )
    )
    payload_metadata = F.struct("payload_bytes", "payload_digest", "page_id")
    is_revisit = F.col("record_type") == "revisit"
    responses = captures.where(~is_revisit)
    revisits = captures.where(is_revisit)
    originals = responses.select(
        F.col("record_id").alias("refers_to"), payload_metadata.alias("full")
    )
    resolved_revisits = revisits.join(originals.distinct(), "refers_to", "left")
    return resolved_revisits.unionByName(
        responses.withColumn("full", payload_metadata)
    ).select(
        "page_id",
        "full.payload_bytes",
        "full.payload_digest",
        "record_type",
        F.when(is_revisit, F.col("full.page_id")).alias("refers_to"),
        "url",
    )
