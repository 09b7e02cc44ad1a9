"""Copies of events without ids; payloads are made up."""

from __future__ import annotations

import json
from fractions import Fraction

import pytest

from convolytics.operators.copies import canonical_json


@pytest.mark.parametrize("a, b, same", [
    ('{"a": 1, "b": [1, 2]}', '{"b":[1.0,2e0],"a":10e-1}', True), ('{"a": "\\u00e9"}', '{"a":"é"}', True), ("[1, 2]", "[2, 1]", False),
    ('"A"', '"a"', False), ('" a"', '"a"', False), ("1", '"1"', False), ("0", "-0.00", True), ("{bad", "{bad ", False), ("NaN", '"?NaN"', False),
    ("1e400", "1e401", False), ("100", "1e2", True), ("12345678901234567890", "12345678901234567891", False), ("null", "false", False),
])
def test_equal_values(a, b, same):
    assert (canonical_json(a) == canonical_json(b)) is same


def frozen(data):
    """A JSON value that compares by value, or the text itself."""
    def freeze(v):
        if isinstance(v, dict):
            return "object", frozenset((k, freeze(x)) for k, x in v.items())
        return ("list", tuple(map(freeze, v))) if isinstance(v, list) else (type(v).__name__, v)

    try:
        return freeze(json.loads(data, parse_int=Fraction, parse_float=Fraction))
    except ValueError:
        return data
