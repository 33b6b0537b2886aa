"""Union of streams of one record type."""

from __future__ import annotations

from pyspark.sql import DataFrame


def union_all_strict(*inputs: DataFrame) -> DataFrame:
    """All rows of every input, duplicates kept, after checking the types are identical.

    Spark would widen differing types silently; a stream of one record type
    must not change type, so any difference in names, order or types raises.
    """
    first = inputs[0]
    expected = [(f.name, f.dataType) for f in first.schema.fields]
    out = first
    for other in inputs[1:]:
        got = [(f.name, f.dataType) for f in other.schema.fields]
        if got != expected:
            raise TypeError(f"union inputs differ in type: {expected} vs {got}")
        out = out.unionByName(other)
    return out
