"""Naive reference implementations of jobs that cannot be expressed in SQL. They share no logic with the library."""

import io
import re
import zipfile
from datetime import date, datetime, timedelta
from decimal import Decimal
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from clerkwork.schemas import MEETINGS

CURRENCY_FIELDS = ("NumCode", "CharCode", "Nominal", "Name", "Value")


def parse_rate_sheet(body: bytes | None) -> tuple[str | None, list[dict]] | None:
    """Return the date string and currency records of a rate sheet, or None if it is malformed."""
    try:
        root = minidom.parseString(body.decode("cp1251")).documentElement
    except (AttributeError, ExpatError, UnicodeDecodeError):
        return None
    currencies = [
        {"ID": _get_attribute(node, "ID")}
        | {
            name: next(map(_get_text, _find_children(node, name)), None)
            for name in CURRENCY_FIELDS
        }
        for node in _find_children(root, "Valute")
    ]
    return _get_attribute(root, "Date"), currencies


def parse_valid_rate_sheet(body: bytes | None) -> tuple[str, list[dict]] | None:
    sheet = parse_rate_sheet(body)
    if (
        sheet
        and sheet[0] is not None
        and all(None not in item.values() and item["Value"] for item in sheet[1])
    ):
        return sheet
    return None


def parse_date(text: str | None) -> date | None:
    try:
        return (
            datetime.strptime(text, "%d.%m.%Y").date()
            if re.fullmatch(r"\d\d\.\d\d\.\d{4}", text or "")
            else None
        )
    except ValueError:
        return None


def expected_csv_rows(body: bytes | None) -> list[tuple]:
    date_text, currencies = parse_valid_rate_sheet(body) or (None, [])
    return [
        tuple(
            text or None
            for text in (
                date_text,
                *list(item.values())[:-1],
                item["Value"].replace(",", "."),
            )
        )
        for item in currencies
    ]


def expected_deduplicated_quotes(fetches: list[dict]) -> list[tuple]:
    """Return the latest (feed, date, currency, code, nominal, value, fetch) rows, sorted by feed and date."""
    latest_quotes = {}
    for fetch in sorted(fetches, key=lambda fetch: fetch["fetch_id"]):
        date_text, currencies = parse_valid_rate_sheet(fetch["body"]) or (None, [])
        for item in currencies if parse_date(date_text) else []:
            has_valid_nominal = (
                re.fullmatch("[0-9]{1,9}", item["Nominal"]) and int(item["Nominal"]) > 0
            )
            if has_valid_nominal and re.fullmatch(
                "[0-9]{1,14}(,[0-9]{1,4})?", item["Value"]
            ):
                value = Decimal(item["Value"].replace(",", "."))
                quote = (
                    item["CharCode"] or None,
                    int(item["Nominal"]),
                    value,
                    fetch["fetch_id"],
                )
                latest_quotes[fetch["feed_id"], parse_date(date_text), item["ID"]] = (
                    quote
                )
    return [(*key, *quote) for key, quote in sorted(latest_quotes.items())]


def expected_latest_rates(fetches: list[dict]) -> list[tuple]:
    latest = {
        (feed, currency): (day, *values)
        for feed, day, currency, _, *values in expected_deduplicated_quotes(fetches)
    }
    return [(*key, *quote) for key, quote in latest.items()]


def parse_workbook_cells(content: bytes | None) -> tuple[list[str], list[dict]] | None:
    """Return the missing headers, and the non-empty rows as dicts of strings, numbers and booleans."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return None

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    first_sheet_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    sheet_part = next(
        item.getAttribute("Target")
        for item in relationships
        if item.getAttribute("Id") == first_sheet_id
    )
    shared_strings = [
        _get_text(item) for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    parsers = {
        "s": lambda text: shared_strings[int(text)],
        "inlineStr": str,
        "b": lambda text: text == "1",
        "": Decimal,
    }
    grid = {}
    for cell in find_elements(f"xl/{sheet_part}", "c"):
        column, row_number = re.fullmatch(
            r"([A-Z]+)(\d+)", cell.getAttribute("r")
        ).groups()
        if (value := parsers[cell.getAttribute("t")](_get_text(cell))) != "":
            grid.setdefault(int(row_number), {})[column] = value
    header = {
        column: name
        for column, name in grid.pop(1, {}).items()
        if name in MEETINGS.names
    }
    rows = [
        {header[column]: value for column, value in row.items() if column in header}
        for row in grid.values()
    ]
    return sorted(set(MEETINGS.names) - set(header.values())), [
        row for row in rows if row
    ]


def expected_workbook_rows(content: bytes | None) -> list[tuple]:
    """Return the typed rows that a workbook should load into the meetings table."""
    missing_headers, rows = parse_workbook_cells(content) or (True, [])
    valid_rows = []
    for row in [] if missing_headers else rows:
        try:
            typed_row = [
                _cast_value(row.get(field.name), field.dataType.simpleString())
                for field in MEETINGS
            ]
        except ValueError:
            continue
        valid_rows.append((typed_row[0] and typed_row[0].lower(), *typed_row[1:]))
    return valid_rows


def _cast_value(value, data_type: str):
    if value is None:
        return None
    if data_type == "string":
        return value if isinstance(value, str) else str(int(value))
    if data_type == "timestamp_ntz":
        if isinstance(value, str):
            return datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
        return datetime(1899, 12, 30) + timedelta(seconds=round(value * 86400))
    return int(value)


def _find_children(node, tag: str) -> list:
    return [child for child in node.childNodes if child.nodeName == tag]


def _get_attribute(node, name: str) -> str | None:
    return node.getAttribute(name) if node.hasAttribute(name) else None


def _get_text(node) -> str:
    return (
        node.nodeValue
        if node.nodeValue is not None
        else "".join(map(_get_text, node.childNodes))
    )
