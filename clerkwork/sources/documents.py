"""Strictly parse a column of JSON or XML documents, returning null for malformed ones."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    concat,
    from_json,
    lit,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from clerkwork.schemas import BIGINT, TEXT, build_schema
from clerkwork.session import temporary_settings

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Limit the bytes parsed per batch: as Python objects, documents take many times their raw size in memory.
XML_BATCH_BYTES = 1 << 19


def parse_json(body: Column, schema: StructType) -> Column:
    """Parse ``body`` into a struct, or return null unless it is a single JSON object matching ``schema``.

    ``from_json`` stops after the first value and ignores trailing content. To detect that content, the body
    is wrapped in an envelope whose last field is only reached if there is none. The field holds a checksum
    of the body, so the body cannot spoof it.
    """
    envelope_schema = build_schema(
        documents=ArrayType(schema), seal=BIGINT, damage=TEXT
    )
    checksum = xxhash64(body)
    wrapped = concat(lit('{"documents":['), body, lit('],"seal":'), checksum, lit("}"))

    def unwrap(parsed: Column) -> Column:
        is_valid = (
            parsed["damage"].isNull()
            & (parsed["seal"] == checksum)
            & (array_size(parsed["documents"]) == 1)
        )
        return when(is_valid, parsed["documents"][0])

    return transform(
        array(from_json(wrapped, envelope_schema, STRICT_JSON_OPTIONS)), unwrap
    )[0]


def limit_xml_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Cap Arrow batches at ``XML_BATCH_BYTES``, rather than 10,000 documents, for actions run in this context."""
    return temporary_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(XML_BATCH_BYTES)}
    )


def parse_xml(
    body: Column,
    encoding: str,
    root_attributes: Sequence[str],
    record_tag: str,
    attributes: Sequence[str],
    child_tags: Sequence[str],
) -> Column:
    """Parse XML bytes into a struct of the root attributes and ``records``, or return null if malformed.

    Each record holds the given attributes and the text of the first child element with each tag. Missing
    values are null and empty values are ''. Spark's ``from_xml`` is unsuitable for validation: it accepts
    text after the root element, matches names case-insensitively, and requires an already decoded body.
    """
    record_schema = build_schema(**dict.fromkeys([*attributes, *child_tags], TEXT))
    document_schema = build_schema(
        **dict.fromkeys(root_attributes, TEXT), records=ArrayType(record_schema)
    )
    arrow_type = to_arrow_type(document_schema)

    def parse_document(content: bytes | None) -> tuple | None:
        try:
            root = ElementTree.fromstring((content or b"").decode(encoding))
        except (ElementTree.ParseError, ValueError):
            return None
        records = [
            (*map(item.get, attributes), *map(item.findtext, child_tags))
            for item in root.findall(record_tag)
        ]
        return (*map(root.get, root_attributes), records)

    @arrow_udf(document_schema)
    def parse_xml_batch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parsed, batch_bytes = [], 0
        for content in (value.as_py() for batch in batches for value in batch):
            parsed.append(parse_document(content))
            batch_bytes += len(content or b" ")
            if batch_bytes >= XML_BATCH_BYTES:
                yield pa.array(parsed, arrow_type)
                parsed, batch_bytes = [], 0
        if parsed:
            yield pa.array(parsed, arrow_type)

    return parse_xml_batch(body)
