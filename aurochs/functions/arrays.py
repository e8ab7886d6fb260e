"""Folds, zips and flattening over array columns.

Zips stop at the shortest input (Spark's ``arrays_zip`` pads with nulls, so the
inputs are sliced first).  An empty sum is 0; an empty subtraction is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def array_sum(arr) -> Column:
    """Sum of a bigint array; 0 for an empty array."""
    return F.aggregate(_col(arr), F.lit(0).cast("long"), lambda acc, x: acc + x)


def array_sub_left(arr) -> Column:
    """``((a1 - a2) - a3) - ...``; a single element gives itself, empty gives null."""
    arr = _col(arr)
    tail = F.slice(arr, 2, F.greatest(F.size(arr) - 1, F.lit(0)))
    return F.when(F.size(arr) > 0,
                  F.aggregate(tail, F.get(arr, 0).cast("long"), lambda acc, x: acc - x))


def array_sub_right(arr) -> Column:
    """``a1 - (a2 - (a3 - ...))``; a single element gives itself, empty gives null."""
    arr = _col(arr)
    folded = F.aggregate(F.reverse(arr), F.lit(0).cast("long"), lambda acc, x: x - acc)
    return F.when(F.size(arr) > 0, folded)


def array_zip(*arrays, names: list[str] | None = None) -> Column:
    """Position-by-position structs of several arrays, stopping at the shortest."""
    cols = [_col(a) for a in arrays]
    shortest = F.least(*[F.size(c) for c in cols]) if len(cols) > 1 else F.size(cols[0])
    sliced = [F.slice(c, 1, shortest) for c in cols]
    zipped = F.arrays_zip(*sliced)
    if names:
        fields = [f"{i}" for i in range(len(cols))]
        zipped = F.transform(zipped, lambda z: F.struct(
            *[z.getField(f).alias(n) for f, n in zip(fields, names)]))
    return zipped


def array_zip_with(f, *arrays) -> Column:
    """Apply an n-ary Column function element-wise, stopping at the shortest."""
    zipped = array_zip(*arrays)
    return F.transform(zipped, lambda z: f(*[z.getField(str(i)) for i in range(len(arrays))]))


def array_flatten_text(nested) -> Column:
    """Integers of a nested list written as JSON text (any depth, ragged), in
    left-to-right order, as a flat bigint array."""
    found = F.regexp_extract_all(_col(nested), F.lit(r"-?[0-9]+"), 0)
    return F.transform(found, lambda s: s.cast("long"))
