"""Copies of events that carry no id, told by their sender, time and content."""

from __future__ import annotations

import json
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

SENT_WITH = ["producer_id", "agent_id", "conversation_id", "type", "ts"]


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _number(text: str) -> dict:
    """A number by its value, in a form that no JSON text can have as a string or list."""
    sign, digits, exponent = Decimal(text).as_tuple()
    value = "".join(map(str, digits)).lstrip("0")
    short = value.rstrip("0")
    return {"": f"{'-' * sign}{short}e{exponent + len(value) - len(short)}" if short else "0", "\0number": True}


def canonical_json(text: str) -> str:
    """The same text for equal JSON values, whatever their key order, spacing, escapes and number forms.

    Anything that is not JSON is returned as it is, after a mark that JSON cannot start with.
    """
    try:
        value = json.loads(text, parse_int=_number, parse_float=_number, parse_constant=_no_constant)
        return json.dumps(value, sort_keys=True, separators=(",", ":"))
    except (ValueError, RecursionError):
        return "?" + text


def merge_copies(events: DataFrame) -> DataFrame:
    """One row per event: its columns, ``first_received_at`` and the number of ``copies``.

    Rows are copies when all of ``SENT_WITH`` and the JSON value of ``data`` are equal; nulls
    are equal to nulls only.  Copies are counted before rows are moved, so an event that was
    sent very often is no burden.  ``data`` is the text of the copy that sorts first.
    """
    ship_package(events.sparkSession)

    @F.pandas_udf("string")
    def canonical(data: pd.Series) -> pd.Series:
        return data.map(canonical_json, na_action="ignore")

    # A digest keeps long payloads out of the grouping key.
    content = F.sha2(canonical("data"), 256)
    groups = events.groupBy(*SENT_WITH, content.alias("_content")).agg(
        F.min("data").alias("data"), F.min("received_at").alias("first_received_at"), F.count(F.lit(1)).alias("copies")
    )
    return groups.drop("_content")
