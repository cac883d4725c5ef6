"""Derive metadata and plain-text records from WARC response records.

Each response produces a `metadata` record, whose JSON holds all its WARC and HTTP headers plus the
page's title, meta tags and links, and a `conversion` record with its text. Both reference the
response by ID, URI and date, and include its digests as well as their own; the metadata record also
references the conversion record. IDs are derived from the response, so task retries write identical
bytes. No shuffle is required: records stream through the tasks that read them.
"""

import gzip
import json
import uuid
from collections.abc import Iterator
from contextlib import suppress
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm.batches import batched_udf, map_rows
from caudal.llm.frames import preserve_other_columns, only
from caudal.llm.html_text import Page, parse_html
from caudal.llm.warc_format import (
    RECORD_END,
    MalformedDataError,
    Message,
    declared_length,
    decode_body,
    digest,
    digest_matches,
    format_record,
    parse_message,
    parse_record,
)
from caudal.session import pickle_module_by_value
from caudal.sources.files import HadoopFileSystem

pickle_module_by_value(__name__)

_DERIVED_SCHEMA = """warc_type: string, record_id: string, refers_to: string, target_uri: string,
    warc_date: string, block_digest: string, source_block_digest: string,
    source_payload_digest: string, digests_match: boolean, problem: string, derived: binary"""
_HTML_TYPES = ("", "text/html", "application/xhtml+xml")
_VERSION = "WARC/1."
_SUFFIXES = {"gzip": ".warc.gz", "none": ".warc"}


@preserve_other_columns("record")
def derive_records(records: DataFrame) -> DataFrame:
    """Explode each response in the binary `record` column into one row per derived record.

    Adds each derived record's `warc_type`, `record_id`, `refers_to`, `target_uri`, `warc_date` and
    `block_digest`, the response's `source_block_digest` and `source_payload_digest` (computed if
    missing), `digests_match` (null if there are no digests to verify) and `problem`.

    Non-response records are dropped. Non-text responses produce only metadata, as do undecodable
    responses, which also set `problem`. An empty page produces an empty conversion record. A null
    or malformed record produces one row with only `problem` set. Input rows are not deduplicated.
    """
    derive_udf = batched_udf(_derive_records, f"array<struct<{_DERIVED_SCHEMA}>>")
    other_columns = records.drop("record").columns
    derived_df = records.select(
        *other_columns, F.inline(derive_udf(F.col("record").cast("binary")))
    )
    return derived_df.withColumnRenamed("derived", "record")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into (`file`, `record`) rows without loading whole files.

    Spark splits the files at apparent record boundaries. Records split inside a block, as with a
    nested archive, are reassembled using their declared length. If a large uncompressed file is
    partitioned at such a point, the fragments are returned as malformed records.
    """
    fragments_df = spark.read.text(path, lineSep=RECORD_END + _VERSION).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("value").cast("binary").alias("piece"),
    )
    return map_rows(fragments_df, _reassemble_records, "file string, record binary")


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write non-null `record` values to a new directory, one WARC file per partition.

    With "gzip", each record is a separate gzip member, as archive tools expect, which allows random
    access by offset. With "none", the files are uncompressed.
    """
    if compression not in _SUFFIXES:
        raise ValueError(f"compression must be one of {tuple(_SUFFIXES)}")
    content = F.col("record").cast("binary")
    line_sep = RECORD_END
    if compression == "gzip":
        content = batched_udf(_gzip_without_trailing_zero, "binary")(content)
        line_sep = "\0"
    text_df = only(records, "record").dropna().select(content.cast("string"))
    text_df.write.text(path, compression="none", lineSep=line_sep)

    fs = HadoopFileSystem(records.sparkSession)
    for name in fs.names(f"{path}/part-*.txt"):
        stem = f"{path}/{name.removesuffix('.txt')}"
        fs.move_over(f"{stem}.txt", stem + _SUFFIXES[compression])


def _gzip_without_trailing_zero(record: bytes) -> bytes:
    """Gzip a record, omitting the final zero byte, which Spark writes as the line separator.

    A gzip member ends with the high byte of its uncompressed size. If that byte is nonzero, an
    empty member is appended so that the last byte is zero.
    """
    compressed = gzip.compress(record + RECORD_END.encode(), compresslevel=6, mtime=0)
    return (compressed + gzip.compress(b"", mtime=0) if compressed[-1] else compressed)[
        :-1
    ]


def _reassemble_records(pieces: Iterator[dict]) -> Iterator[tuple[str, bytes]]:
    version = _VERSION.encode()
    terminator = RECORD_END.encode()
    for file, rows in groupby(pieces, itemgetter("file")):
        fragments = (row["piece"] for row in rows)
        for fragment in fragments:
            record = bytearray(version + fragment.removeprefix(version))
            with suppress(MalformedDataError):
                partial_message = parse_message(bytes(record), "WARC")
                expected_size = (
                    len(record)
                    - len(partial_message.body)
                    + declared_length(partial_message)
                )
                while (
                    len(record) < expected_size
                    and (next_fragment := next(fragments, None)) is not None
                ):
                    record += terminator + version + next_fragment
                if not record[expected_size:].strip():
                    del record[expected_size:]
            yield file, bytes(record)


def _derive_records(data: bytes | None) -> list[dict]:
    try:
        source = parse_record(data or b"")
    except MalformedDataError as exc:
        return [{"problem": str(exc)}]
    if (source.get("WARC-Type") or "").lower() != "response":
        return []
    if not source.get("WARC-Record-ID"):
        return [{"problem": "no record id"}]

    response = page = parse_error = None
    try:
        response = parse_message(source.body, "HTTP")
        page = _parse_page(response)
    except MalformedDataError as exc:
        parse_error = str(exc)

    source_metadata = _source_metadata(
        source, response.body if response else source.body
    ) | {"problem": parse_error}
    blocks = {"metadata": ("application/json", _build_envelope(source, response, page))}
    if page:
        blocks["conversion"] = ("text/plain; charset=utf-8", page.text)
    seed = f"{source_metadata['refers_to']} {source_metadata['source_block_digest']}"
    record_ids = {
        warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{seed} {warc_type}').urn}>"
        for warc_type in blocks
    }
    return [
        _build_derived_record(warc_type, *block, source_metadata, record_ids)
        for warc_type, block in blocks.items()
    ]


def _parse_page(response: Message) -> Page | None:
    media_type = (response.get("Content-Type") or "").partition(";")[0].strip().lower()
    if media_type in _HTML_TYPES:
        return parse_html(decode_body(response))
    return Page(decode_body(response)) if media_type.startswith("text/") else None


def _source_metadata(source: Message, payload: bytes) -> dict:
    """Return the source metadata shared by all records derived from a response."""
    block_digest = source.get("WARC-Block-Digest")
    payload_digest = source.get("WARC-Payload-Digest")
    digest_checks = {
        digest_matches(block_digest, source.body),
        digest_matches(payload_digest, payload),
    } - {None}
    return {
        "refers_to": source.get("WARC-Record-ID"),
        "target_uri": source.get("WARC-Target-URI"),
        "warc_date": source.get("WARC-Date"),
        "source_block_digest": block_digest or digest(source.body),
        "source_payload_digest": payload_digest or digest(payload),
        "digests_match": min(digest_checks, default=None),
    }


def _build_envelope(
    source: Message, response: Message | None, page: Page | None
) -> str:
    """Build the JSON envelope. Headers are name/value pairs to preserve order and duplicates."""
    response_metadata = {}
    if response:
        response_metadata |= {
            "Status-Line": response.first_line,
            "Headers": response.fields,
        }
    if page:
        head = {"Title": page.title, "Metas": page.metas}
        response_metadata["HTML-Metadata"] = {"Head": head, "Links": page.links}
    envelope = {
        "Format": source.first_line,
        "WARC-Header-Metadata": source.fields,
        "Payload-Metadata": {"HTTP-Response-Metadata": response_metadata},
    }
    return json.dumps({"Envelope": envelope})


def _build_derived_record(
    warc_type: str,
    media_type: str,
    text: str,
    source_metadata: dict,
    record_ids: dict[str, str],
) -> dict:
    block = text.encode(errors="replace")
    record_metadata = {
        "warc_type": warc_type,
        "record_id": record_ids[warc_type],
        "block_digest": digest(block),
    }
    fields = [
        ("WARC-Type", warc_type),
        ("WARC-Record-ID", record_ids[warc_type]),
        ("WARC-Date", source_metadata["warc_date"]),
        ("WARC-Target-URI", source_metadata["target_uri"]),
        ("WARC-Refers-To", source_metadata["refers_to"]),
        ("WARC-Source-Block-Digest", source_metadata["source_block_digest"]),
        ("WARC-Source-Payload-Digest", source_metadata["source_payload_digest"]),
        (
            "WARC-Concurrent-To",
            record_ids.get("conversion") if warc_type == "metadata" else None,
        ),
        ("WARC-Block-Digest", record_metadata["block_digest"]),
        ("Content-Type", media_type),
    ]
    return source_metadata | record_metadata | {"derived": format_record(fields, block)}
