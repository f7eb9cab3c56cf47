"""Column expressions over word arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``use``, also where lambdas refer to it."""
    return F.transform(F.array(value), use)[0]


def window_hashes(words: Column, width: int) -> Column:
    """Hash of every run of ``width`` consecutive words; element ``i`` starts at word ``i``."""
    def runs(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - width)
        return F.when(F.size(h) >= width, F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(width)]))
                      ).otherwise(F.array().cast("array<bigint>"))

    return bind(F.transform(words, lambda w: F.xxhash64(w)), runs)
