"""Deterministic pseudorandom values derived from a seed and a row ID.

``rand()`` varies with partitioning and task retries. A hash of the ID is stable, so any task can
recompute any row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    get,
    greatest,
    lit,
    pmod,
    split,
    xxhash64,
)


@dataclass(frozen=True)
class RandomSampler:
    """Samples a value per row ID in column ``key``. Different tags yield independent values."""

    seed: int
    key: str

    def bits(self, tag: str) -> Column:
        return xxhash64(
            lit(f"{self.seed}:{self.key}:{tag}"), col(self.key).cast("long")
        )

    def integer(self, tag: str, low: int, high: int | Column) -> Column:
        """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
        return pmod(self.bits(tag), lit(high - low + 1)) + low

    def choice(self, tag: str, options: Sequence[str]) -> Column:
        """Sample uniformly from ``options``, which must not contain newlines."""
        # One literal builds much faster than one per option, and Spark constant-folds the split.
        options_array = split(lit("\n".join(options)), "\n")
        return get(options_array, pmod(self.bits(tag), len(options)).cast("int"))

    def day(self, tag: str, start: date | Column, end: date) -> Column:
        """Sample a date uniformly from ``start`` to ``end``, inclusive.

        Return ``start`` if it is after ``end``.
        """
        span_days = greatest(datediff(lit(end), lit(start)), lit(0))
        return date_add(lit(start), self.integer(tag, 0, span_days).cast("int"))
