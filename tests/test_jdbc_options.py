"""JDBC option building (no database is started in the tests)."""

from __future__ import annotations

import pytest

from shoplake.sources.jdbc import JdbcConnection, read_options


def test_partitioned_read_options():
    # Made-up connection details for the test.
    conn = JdbcConnection("jdbc:postgresql://db.invalid:5432/shop", {"user": "u", "password": "made-up-secret"})
    opts = read_options(conn, "orders", "order_id", (1, 1000), 16)
    assert opts["partitionColumn"] == "order_id"
    assert (opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == ("1", "1000", "16")
    assert opts["dbtable"] == "orders" and opts["user"] == "u"
    assert "made-up-secret" not in repr(conn)


def test_partitioned_read_needs_bounds():
    with pytest.raises(ValueError):
        read_options(JdbcConnection("jdbc:x"), "orders", "order_id")
