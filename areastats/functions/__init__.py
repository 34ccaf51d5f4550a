"""Scalar column expressions used by the ingest and roll-up operators."""

from areastats.functions.cleaning import (
    blank_for_null,
    day_first_date,
    decimal_number,
    iso_date,
    ratio,
    reorder_day_first,
    strip_outer_space,
    strip_thousands,
    sum_of_bands,
    whole_number,
    zero_for_null,
)

__all__ = [
    "blank_for_null",
    "day_first_date",
    "decimal_number",
    "iso_date",
    "ratio",
    "reorder_day_first",
    "strip_outer_space",
    "strip_thousands",
    "sum_of_bands",
    "whole_number",
    "zero_for_null",
]
