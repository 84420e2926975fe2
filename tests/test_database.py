"""Tests for the JDBC source. The test database is in-memory Derby embedded in the test JVM, not a server."""

from datetime import date

import pytest
from clerkwork.session import temporary_settings
from clerkwork.sources.database import SETTINGS_PREFIX, Database

EDGE_CASE_ARTICLES = [
    *((article_id, f"Заголовок {article_id}") for article_id in range(40)),
    (None, "no id"),
    (None, "no id"),
    (-(2**63), ""),
    (2**63 - 1, None),
    (1, " two\nlines 😀 " + "x" * 40_000),
]


def test_reads_connection_settings_and_hides_password_in_repr(spark):
    # These are dummy credentials.
    settings = {
        "url": "jdbc:x://host/db",
        "user": "reader",
        "password": "made-up",
        "maxConnections": "2",
    }
    with temporary_settings(
        spark,
        {f"{SETTINGS_PREFIX}.dwh.{key}": value for key, value in settings.items()},
    ):
        database = Database.from_settings(spark, "dwh")
    assert database == Database("jdbc:x://host/db", "reader", "made-up", None, 2)
    assert "made-up" not in repr(database)
    with pytest.raises(ValueError, match="dwh.url"):
        Database.from_settings(spark, "dwh")
