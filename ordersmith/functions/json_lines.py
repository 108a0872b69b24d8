"""Strict test of whole lines of a JSON Lines file."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from ordersmith.functions.text import _col, strip_white_space

# Numbers stay text: their size doesn't matter here, and long ones would be refused.
_DECODER = json.JSONDecoder(parse_int=str, parse_float=str)


def _is_object(line: str) -> bool:
    try:
        return isinstance(_DECODER.decode(line), dict)
    except (ValueError, RecursionError):
        return False


@F.pandas_udf(BooleanType())
def _checked_in_full(lines: pd.Series) -> pd.Series:
    return lines.map(_is_object, na_action="ignore").astype("boolean")


def is_json_object(line) -> Column:
    """True when the whole line, white space around it aside, is exactly one JSON object.

    NaN, Infinity and -Infinity count as numbers, and names may repeat.  A line with
    thousands of nested levels, which no parser reads, doesn't pass.  Null stays null.
    """
    return _checked_in_full(strip_white_space(_col(line)))


def is_plain_json_object(line) -> Column:
    """True only for lines that :func:`is_json_object` accepts, but not for all of them.

    This test stays in the JVM, where it settles nearly every line of a sound feed.  Spark's
    parser ignores what follows the first value.  So the line is put in an array before a
    mark that no line contains, its own hash: the mark is found only where the line ends.
    """
    text = strip_white_space(_col(line))
    mark = F.sha2(text, 256)
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    ends = F.coalesce(F.try_variant_get(parsed, "$[1]", "string") == mark, F.lit(False))
    return ends & text.startswith("{")
