"""Column-level helpers. Each returns a JVM-side expression; none is a UDF."""

from wardflow.functions.parse import (
    is_numeric, whole_number, parse_date, json_payload, pct, exact_whole_number,
)

__all__ = ["is_numeric", "whole_number", "parse_date", "json_payload", "pct",
           "exact_whole_number"]
