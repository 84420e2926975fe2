"""Builders for small test inputs. All names, addresses and numbers are synthetic."""

import io
import json
import random
import zipfile
from datetime import date, datetime, timedelta
from xml.sax.saxutils import escape

from clerkwork.schemas import MEETINGS

MONDAY = datetime(2022, 3, 7, 9)
SHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
PACKAGE_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)


def make_invitation(
    meeting="m", tabnum=2, start=MONDAY, minutes=60, **overrides
) -> dict:
    """Build an accepted invitation from employee 1, with ``overrides`` replacing the default fields."""
    return {
        **dict.fromkeys(MEETINGS.names),
        "meeting_id": meeting,
        "domain": "head",
        "subject": "Sync",
        "meeting_place": "R1",
        "meeting_initiator": "u1@example.com",
        "member": f"u{tabnum}@example.com",
        "member_responce_status": "accept",
        "meeting_start_dttm": start,
        "meeting_end_dttm": start + timedelta(minutes=minutes),
        "version": 1,
        "tabnum": tabnum,
        "initiator_tabnum": 1,
        **overrides,
    }


def make_colliding_invitations(count: int, seed: int) -> list[dict]:
    """Generate random low-cardinality invitations, so key collisions, ties and nulls are frequent."""
    choice = random.Random(seed).choice
    start_times = [
        MONDAY + timedelta(hours=hours)
        for hours in (0, 1, 14, 24, 120, 168, 24 * 19 + 17)
    ]
    return [
        make_invitation(
            meeting=choice(["a", "b", "c", "d", "e", "f", None]),
            tabnum=choice([None, 0, -3, *range(1, 12), 2**40]),
            start=choice(start_times),
            minutes=choice([-5, 0, 30, 60, 60, 90.5, 3000]),
            subject=choice(
                ["Sync"] * 9
                + [
                    "Plan",
                    " ",
                    "",
                    None,
                    "Отменено: Sync",
                    "canceled: Sync",
                    "😀",
                    "\uffee",
                ]
            ),
            meeting_place=choice([None, "", "R1"]),
            domain=choice([None, "head", "north"]),
            member=choice(
                ["a@x", "A@x", "a@x ", "b@x", "c@x", "/O=x", "/o=x", "", None]
            ),
            meeting_initiator=choice(
                ["a@x", "b@x", "z@x", "z@x", "z@x", "x/org", None]
            ),
            initiator_tabnum=choice([None, 0, 1, 2, 3, 4]),
            member_responce_status=choice(
                ["accept"] * 4 + ["decline", "Decline", None]
            ),
            version=choice([None, 1, 2, 3]),
        )
        for _ in range(count)
    ]


class RawCell(str):
    """Raw XML for a cell, with an ``{address}`` placeholder for its address attribute."""


def make_workbook(
    *sheets: list[list], shared_strings=True, addresses=True, properties=""
) -> bytes:
    """Build an xlsx file. Sheet files are numbered in reverse, so the first tab is not the first sheet file."""
    string_table: dict[str, int] = {}

    def render_cell(value, address: str) -> str:
        address = f' r="{address}"' if addresses else ""
        if isinstance(value, RawCell):
            return value.format(address=address)
        if value is None:
            return "" if addresses else "<c/>"
        if isinstance(value, bool):
            return f'<c{address} t="b"><v>{int(value)}</v></c>'
        if isinstance(value, datetime):
            return f'<c{address} s="1"><v>{(value - datetime(1899, 12, 30)) / timedelta(days=1):.10f}</v></c>'
        if not isinstance(value, str):
            return f"<c{address}><v>{value}</v></c>"
        if shared_strings:
            return f'<c{address} t="s"><v>{string_table.setdefault(value, len(string_table))}</v></c>'
        return f'<c{address} t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'

    def render_sheet(rows: list[list]) -> str:
        body = "".join(
            (f'<row r="{row_number}">' if addresses else "<row>")
            + "".join(
                render_cell(value, f"{_column_letters(index)}{row_number}")
                for index, value in enumerate(row)
            )
            + "</row>"
            for row_number, row in enumerate(rows, 1)
        )
        return f'<worksheet xmlns="{SHEET_NAMESPACE}"><sheetData>{body}</sheetData></worksheet>'

    sheet_ids = range(len(sheets), 0, -1)
    parts = {
        f"xl/worksheets/sheet{sheet_id}.xml": render_sheet(rows)
        for sheet_id, rows in zip(sheet_ids, sheets, strict=True)
    }
    strings_xml = "".join(
        f'<si><t xml:space="preserve">{escape(text)}</t></si>' for text in string_table
    )
    sheets_xml = "".join(
        f'<sheet name="tab{sheet_id}" sheetId="{sheet_id}" r:id="r{sheet_id}"/>'
        for sheet_id in sheet_ids
    )
    relationships = [
        (f"r{sheet_id}", "worksheet", f"worksheets/sheet{sheet_id}.xml")
        for sheet_id in sheet_ids
    ]
    parts |= {
        "xl/sharedStrings.xml": f'<sst xmlns="{SHEET_NAMESPACE}">{strings_xml}</sst>',
        "xl/workbook.xml": f'<workbook xmlns="{SHEET_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}">{properties}'
        f"<sheets>{sheets_xml}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            [*relationships, ("s", "sharedStrings", "/xl/sharedStrings.xml")]
        ),
        "_rels/.rels": _relationships_xml([("w", "officeDocument", "xl/workbook.xml")]),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in sorted(parts.items()):
            archive.writestr(name, text)
    return buffer.getvalue()


def make_calendar_export(
    *invitations: dict, columns=MEETINGS.names, **options
) -> bytes:
    """Build a single-sheet xlsx calendar export."""
    return make_workbook(
        [list(columns), *([row.get(name) for name in columns] for row in invitations)],
        **options,
    )


def make_currency(
    currency_id="C1", value="12,5", nominal="1", name="Талер", **overrides
) -> str:
    """Build the XML element for one currency in a rate sheet, omitting fields that are None."""
    fields = {
        "NumCode": "036",
        "CharCode": "QQA",
        "Nominal": nominal,
        "Name": name,
        "Value": value,
        **overrides,
    }
    children = "".join(
        f"<{tag}>{text}</{tag}>" for tag, text in fields.items() if text is not None
    )
    return (
        f"<Valute>{children}</Valute>"
        if currency_id is None
        else f'<Valute ID="{currency_id}">{children}</Valute>'
    )


def make_rate_sheet(*currencies: str, day: str | None = "01.03.2022") -> bytes:
    date_attr = "" if day is None else f' Date="{day}"'
    text = f'<?xml version="1.0" encoding="windows-1251"?><ValCurs{date_attr}>{"".join(currencies)}</ValCurs>'
    return text.encode("cp1251")


def make_rate_fetch(
    fetch_id: int, body: bytes | None, feed=1, requested=date(2022, 3, 1)
) -> tuple:
    return fetch_id, feed, requested, MONDAY + timedelta(minutes=fetch_id), body


def make_location(location_id, residents=0, **overrides) -> dict:
    defaults = {
        "id": location_id,
        "name": f"Place {location_id}",
        "type": "Planet",
        "dimension": "D",
    }
    return {**defaults, "residents": ["someone"] * residents, **overrides}


def page(*locations, pages=1) -> str:
    return json.dumps({"info": {"pages": pages}, "results": list(locations)})


def make_response(
    fetch_id: int,
    crawl_id: int,
    page_number: int,
    body: str | None,
    status: int | None = 200,
) -> tuple:
    return (
        fetch_id,
        crawl_id,
        page_number,
        status,
        MONDAY + timedelta(minutes=fetch_id),
        body,
    )


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _relationships_xml(relationships: list[tuple[str, str, str]]) -> str:
    children = "".join(
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    return f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NAMESPACE}">{children}</Relationships>'
