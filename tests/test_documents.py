"""Tests for XML parsing. All documents are synthetic."""

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clerkwork.sources import documents
from clerkwork.sources.documents import parse_xml


def sheet(number: int) -> bytes:
    records = "".join(
        f'<Item ID="id{index}"><Name>name {number} {index}</Name></Item>'
        for index in range(60)
    )
    return f'<Sheet No="{number}">{records}</Sheet>'.encode()


def parse_xml_body():
    return parse_xml(col("body"), "utf-8", ["No"], "Item", ["ID"], ["Name"])


def test_parses_large_batch_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda _: lambda func: lambda _: func)
    parse_batches = parse_xml(None, "utf-8", ["No"], "Item", ["ID"], ["Name"])
    bodies = pa.array(map(sheet, range(3000)), pa.binary())
    tracemalloc.start()
    try:
        row_count = sum(map(len, parse_batches(iter([bodies]))))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert row_count == len(bodies) and peak_bytes < bodies.nbytes / 2


def test_parsing_preserves_row_alignment_across_batches(spark):
    bodies = [
        None if number % 7 == 0 else sheet(number)[: None if number % 5 else -1]
        for number in range(700)
    ]
    assert sum(len(body or b"") for body in bodies) > 2 * documents.XML_BATCH_BYTES
    documents_df = spark.createDataFrame(
        list(enumerate(bodies)), "number int, body binary"
    ).coalesce(1)
    actual = dict(
        documents_df.select("number", parse_xml_body()["records"][59]["Name"]).collect()
    )
    assert actual == {
        number: f"name {number} 59" if number % 7 and number % 5 else None
        for number in range(700)
    }
