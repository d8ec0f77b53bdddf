"""Python values as constants in a query plan."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Sequence, element_type: str) -> Column:
    """A typed array constant. Unlike `lit`, it takes one call to the JVM however long it is."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
