"""User functions over small groups, applied in one pass per partition.

``applyInPandas`` ships every group to Python as its own Arrow batch, which
costs more than the function itself when groups are many and small (one key's
rows in one window).  Here rows are hash-partitioned on the group key, sorted
within each partition, and one ``mapInPandas`` pass cuts the sorted batches
into groups; a group that straddles two batches is carried over, so memory is
bounded by one batch plus one group.  The function returns its output rows as
tuples (zero or more per group), which are gathered into one frame per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def apply_sorted_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_cols: Sequence[str],
    fn: Callable[[tuple, pd.DataFrame], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Calls ``fn(key, rows)`` once per distinct ``group_cols`` value, rows sorted by ``sort_cols``."""
    group_cols = list(group_cols)
    names = df.sparkSession.createDataFrame([], schema).columns
    ordered = df.repartition(*group_cols).sortWithinPartitions(*group_cols, *sort_cols)

    def starts_of(pdf: pd.DataFrame) -> np.ndarray:
        keys = pdf[group_cols].astype(object)
        keys = keys.where(keys.notna(), "\0null")
        change = (keys != keys.shift()).any(axis=1).to_numpy()
        change[0] = True
        return np.flatnonzero(change)

    def call(pdf: pd.DataFrame, starts: np.ndarray, stop: int, out: list) -> None:
        if len(starts) == 0:
            return
        keys = pdf[group_cols].iloc[starts].itertuples(index=False, name=None)
        bounds = list(starts) + [stop]
        for key, a, b in zip(keys, bounds[:-1], bounds[1:]):
            out.extend(fn(key, pdf.iloc[a:b]))

    def frame(rows: list) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=names) if rows else pd.DataFrame({n: [] for n in names})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for pdf in batches:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            pdf = pdf.reset_index(drop=True)
            starts = starts_of(pdf)
            last = int(starts[-1])
            carry = pdf.iloc[last:]
            rows: list = []
            call(pdf, starts[:-1], last, rows)
            if rows:
                yield frame(rows)
        if carry is not None and len(carry):
            carry = carry.reset_index(drop=True)
            rows = []
            call(carry, starts_of(carry), len(carry), rows)
            if rows:
                yield frame(rows)

    return ordered.mapInPandas(run, schema)
