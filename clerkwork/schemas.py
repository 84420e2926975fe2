"""Schema definitions for the input tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    return StructType([schema[name] for name in names])


# Calendar export schema. Column names keep the spelling used by the export.
# ``tabnum`` is a personnel number and ``fio`` is a full name.
MEETINGS = build_schema(
    meeting_id=TEXT,
    domain=TEXT,
    importance_type=TEXT,
    members_cnt=INT,
    subject=TEXT,
    meeting_place=TEXT,
    meeting_initiator=TEXT,
    init_fio=TEXT,
    init_legacyexchangedn_flg=INT,
    member=TEXT,
    member_fio=TEXT,
    member_legacyexchangedn_flg=INT,
    member_status=TEXT,
    member_responce_status=TEXT,
    meeting_start_dttm=TIMESTAMP_NTZ,
    meeting_end_dttm=TIMESTAMP_NTZ,
    version=INT,
    tabnum=BIGINT,
    initiator_tabnum=BIGINT,
)

MEETING_WORKBOOKS = build_schema(
    file_id=BIGINT, file_name=TEXT, uploaded_at=TIMESTAMP_NTZ, content=BINARY
)

STAFF_INSERTS = build_schema(tabnum=BIGINT, name=TEXT, age=INT, statement_no=INT)

STUDENTS = build_schema(id=BIGINT, birthday=DATE)

STUDENT_IN_CLASS = build_schema(student=BIGINT, class_id=BIGINT)

RATE_DOCUMENTS = build_schema(
    fetch_id=BIGINT,
    feed_id=BIGINT,
    request_date=DATE,
    fetched_at=TIMESTAMP_NTZ,
    body=BINARY,
)

LOCATION_PAGES = build_schema(
    fetch_id=BIGINT,
    crawl_id=BIGINT,
    page=INT,
    http_status=INT,
    fetched_at=TIMESTAMP_NTZ,
    body=TEXT,
)

ARTICLES = build_schema(id=BIGINT, heading=TEXT)

CARDS = build_schema(id=BIGINT, card_number=TEXT)

# Loan application schema. ``dataset`` identifies the train/test split.
CREDIT_APPLICATIONS = build_schema(
    client_id=BIGINT,
    age=INT,
    sex=TEXT,
    married=BOOLEAN,
    salary=DOUBLE,
    successfully_credit_completed=INT,
    credit_completed_amount=DOUBLE,
    active_credits=INT,
    active_credits_amount=DOUBLE,
    credit_amount=DOUBLE,
    is_credit_closed=INT,
    dataset=TEXT,
)

# Shop session schema. Labelled sessions also have ``is_bot``.
NEW_SESSIONS = build_schema(
    session_id=TEXT,
    user_type=TEXT,
    platform=TEXT,
    duration=BIGINT,
    item_info_events=BIGINT,
    select_item_events=BIGINT,
    make_order_events=BIGINT,
    events_per_min=DOUBLE,
)

SESSION_STATS = StructType([*NEW_SESSIONS.fields, StructField("is_bot", INT)])

TABLES = {
    "meetings": MEETINGS,
    "meeting_workbooks": MEETING_WORKBOOKS,
    "staff_inserts": STAFF_INSERTS,
    "students": STUDENTS,
    "student_in_class": STUDENT_IN_CLASS,
    "rate_documents": RATE_DOCUMENTS,
    "location_pages": LOCATION_PAGES,
    "articles": ARTICLES,
    "cards": CARDS,
    "credit_applications": CREDIT_APPLICATIONS,
    "session_stats": SESSION_STATS,
    "new_sessions": NEW_SESSIONS,
}
