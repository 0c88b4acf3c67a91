"""Values and responses that must not slip through, and attributes that changed at the source."""

from __future__ import annotations

import pytest

from shoplake.functions import parse_long_text
from shoplake.plans.quality import attribute_drift


def test_digits_with_a_line_break_are_no_number(spark):
    texts = spark.createDataFrame([("12",), ("12\n",), ("-3",)], "t string")
    assert [r[0] for r in texts.select(parse_long_text("t")).collect()] == [12, None, -3]


def test_attribute_drift(spark):
    schema = "id long, name string"
    source = [(1, "a"), (1, "a"), (2, "b"), (2, None), (3, "c"), (4, " d"), (None, "x")]
    held = [(1, "a"), (2, "b"), (4, "d"), (5, "e"), (None, "y")]
    found = attribute_drift(
        {"dim": spark.createDataFrame(source, schema)}, {"dim": spark.createDataFrame(held, schema)}
    )
    assert sorted(map(tuple, found.collect())) == [
        ("dim", 2, "name", [None, "b"], ["b"]),
        ("dim", 4, "name", [" d"], ["d"]),
    ]
