"""Derive a metadata (WAT) record and a plain-text (WET) record from each response in a web crawl.

Both reference the response in ``WARC-Refers-To`` and copy its target URI and date. The metadata record
also references the text record. Its JSON body preserves all WARC and HTTP headers of the response in
order, along with the response's digests and their verification results.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm import warc
from tillhouse.llm.arrays import iter_text_chunks
from tillhouse.llm.pages import ParsedPage, read_page
from tillhouse.llm.tasks import map_batches
from tillhouse.llm.warc import Message
from tillhouse.sources import folders
from tillhouse.workspace import materialize

_TEXT_COLUMNS = "warc_type record_id refers_to target_uri date source_digest block_digest problem".split()
_SCHEMA = pa.schema(
    [*((name, pa.string()) for name in _TEXT_COLUMNS), ("record", pa.binary())]
)
_BYTES_PER_BATCH = 2**22


def derive_records(records: DataFrame) -> DataFrame:
    """Derive ``metadata`` and ``conversion`` records from each response in the binary column ``record``.

    Each output row has the new ``record`` and the string columns ``warc_type``, ``record_id``,
    ``refers_to``, ``target_uri``, ``date``, ``block_digest``, ``source_digest`` (the response's payload
    digest) and ``problem`` (an error message, if any). Needs no shuffle and ignores other input columns.

    Record IDs are derived from the response ID, so duplicate records and reruns produce identical bytes.
    An empty page produces an empty text record. Other media types and payloads that cannot be decompressed
    produce metadata only. Non-response records are skipped. A null or malformed record produces a row with
    only ``problem`` set.
    """
    return map_batches(
        records.select("record"), _derive_batches, from_arrow_schema(_SCHEMA)
    )


def build_derivatives(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Convert the WARC files in ``source`` into ``wat`` and ``wet`` folders under a new ``output`` directory.

    Also writes and returns ``index.parquet``: the output of ``derive_records`` without the ``record`` column.
    """
    output = folders.require_empty(spark, output)
    derived = materialize(derive_records(warc.read_warc(spark, source)))
    for name, warc_type in (("wat", "metadata"), ("wet", "conversion")):
        warc.write_warc(
            derived.where(F.col("warc_type") == warc_type),
            f"{output}/{name}",
            f"warc.{name}",
        )
    derived.drop("record").write.parquet(f"{output}/index.parquet")
    return spark.read.parquet(f"{output}/index.parquet")


def _derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_chunks(batch["record"], _BYTES_PER_BATCH):
            derived = [
                row
                for record in batch["record"][chunk].to_pylist()
                for row in _derive_from_record(record or b"")
            ]
            yield pa.RecordBatch.from_pylist(derived, _SCHEMA)


def _derive_from_record(record: bytes) -> list[dict]:
    try:
        source = warc.parse_record(record)
    except ValueError as error:
        return [{"problem": str(error)}]
    if source.get("WARC-Type", "").lower() != "response":
        return []

    http = Message.parse(source.body) if source.body.startswith(b"HTTP/") else None
    digests = {
        "block": _verify_digest(source.body, source.get("WARC-Block-Digest")),
        "payload": _verify_digest(
            (http or source).body, source.get("WARC-Payload-Digest")
        ),
    }
    problem = next(
        (
            f"the {part} digest is wrong"
            for part, check in digests.items()
            if check["holds"] is False
        ),
        None,
    )
    try:
        page = read_page(http or source)
    except ValueError as error:
        page, problem = None, str(error)
    common_fields = {
        "refers_to": source.get("WARC-Record-ID")
        or _make_record_id(warc.digest(record)),
        "target_uri": source.get("WARC-Target-URI"),
        "date": source.get("WARC-Date"),
        "source_digest": digests["payload"]["value"],
        "problem": problem,
    }
    text_records = (
        [
            _build_derived_record(
                common_fields, "conversion", "text/plain; charset=utf-8", page.text
            )
        ]
        if page
        else []
    )
    metadata_json = json.dumps(
        _build_metadata(source, http, page) | {"digests": digests}, ensure_ascii=False
    )
    concurrent_to = text_records[0]["record_id"] if text_records else None
    return [
        _build_derived_record(
            common_fields, "metadata", "application/json", metadata_json, concurrent_to
        ),
        *text_records,
    ]


def _verify_digest(data: bytes, declared_digest: str | None) -> dict:
    return {
        "value": declared_digest or warc.digest(data),
        "holds": warc.matches_digest(data, declared_digest),
    }


def _build_metadata(
    source: Message, http: Message | None, page: ParsedPage | None
) -> dict:
    return {
        "warc": {"version": source.first_line, "headers": source.fields},
        "http": http
        and {
            "status_line": http.first_line,
            "headers": http.fields,
            "payload_bytes": len(http.body),
        },
        "page": page and {"title": page.title, "links": page.links},
    }


def _build_derived_record(
    common_fields: dict,
    warc_type: str,
    content_type: str,
    content: str,
    concurrent_to: str | None = None,
) -> dict:
    block = content.encode()
    record_id = _make_record_id(f"{warc_type} of {common_fields['refers_to']}")
    block_digest = warc.digest(block)
    headers = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Refers-To": common_fields["refers_to"],
        "WARC-Concurrent-To": concurrent_to,
        "WARC-Target-URI": common_fields["target_uri"],
        "WARC-Date": common_fields["date"],
        "WARC-Refers-To-Payload-Digest": common_fields["source_digest"],
        "WARC-Block-Digest": block_digest,
        "Content-Type": content_type,
    }
    record = warc.build_record(headers, block)
    return common_fields | {
        "warc_type": warc_type,
        "record_id": record_id,
        "block_digest": block_digest,
        "record": record,
    }


def _make_record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"
