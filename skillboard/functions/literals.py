"""Map and array literals, sent to the JVM as one JSON string to avoid a Py4J call per element."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: Mapping | Sequence, data_type: str) -> Column:
    """Return `value` as a literal of `data_type`, e.g. 'map<string, int>' or 'array<double>'."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def map_lookup(mapping: Mapping, key: Column, value_type: str) -> Column:
    """Look up a string or integer `key` in a small `mapping`, returning null if it is missing."""
    return F.try_element_at(
        typed_literal(mapping, f"map<string, {value_type}>"), key.cast("string")
    )
