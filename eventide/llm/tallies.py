"""Counting many small items inside a task before they are shuffled."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd


def partial_counts(found: Iterable[dict], columns: list[str], most: int = 500_000) -> Iterator[pd.DataFrame]:
    """Add up dictionaries of counts; yield the sums as rows (key, or parts of a tuple key, and ``n``).

    A task holds about ``most`` keys. When it has more, it hands on what it has
    and starts anew, so a key may come several times and must be summed again.
    """
    total: dict = {}
    for counts in found:
        for key, n in counts.items():
            total[key] = total.get(key, 0) + n
        if len(total) > most:
            yield _frame(total, columns)
            total = {}
    yield _frame(total, columns)


def _frame(total: dict, columns: list[str]) -> pd.DataFrame:
    keys = zip(*total) if len(columns) > 1 and total else [list(total)] * len(columns)
    return pd.DataFrame({c: pd.Series(list(k), dtype=object) for c, k in zip(columns, keys)}
                        | {"n": pd.Series(list(total.values()), dtype="int64")})
