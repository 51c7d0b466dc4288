"""Bin numeric values into bands with inclusive lower bounds."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


def band_number(value: Column, edges: Sequence[float]) -> Column:
    """Return the 1-based index of the band containing the value, or null for null input."""
    if any(lower >= upper for lower, upper in pairwise(edges)):
        raise ValueError(f"band edges must ascend: {list(edges)}")
    band_expr = F.when(value.isNull(), None)
    for band_index, edge in enumerate(edges, start=1):
        band_expr = band_expr.when(value < edge, band_index)
    return band_expr.otherwise(len(edges) + 1)


def band_names(edges: Sequence[float], unit: str = "") -> list[str]:
    """Return the display labels of all bands in ascending order."""
    edge_labels = [f"{edge:,.15g}{unit}" for edge in edges]
    if not edge_labels:
        return ["Any"]
    inner_labels = [
        f"{lower} to under {upper}" for lower, upper in pairwise(edge_labels)
    ]
    return [f"Under {edge_labels[0]}", *inner_labels, f"{edge_labels[-1]} and over"]


def band_label(band_index: Column, edges: Sequence[float], unit: str = "") -> Column:
    """Return the display label for a 1-based band index."""
    return F.get(F.lit(band_names(edges, unit)), band_index - 1)


def position_in(value: Column, ordered_values: Sequence[str]) -> Column:
    """Return the value's 1-based position in ``ordered_values``, or null if not found."""
    return F.nullifzero(F.array_position(F.lit(list(ordered_values)), value)).cast(
        "int"
    )
