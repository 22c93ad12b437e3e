"""Column expressions shared by the queries."""

from flightlens.functions.columns import (
    DEP_TIME_PATTERN,
    csv_field,
    dep_hour,
    flight_label,
    is_number,
    key_id,
    parsed_date,
    parsed_int,
    parsed_number,
    positive,
    rounded_six,
    shortest_decimal,
    six_decimals,
    truncated_weight,
    two_decimals,
)

__all__ = [
    "DEP_TIME_PATTERN",
    "csv_field",
    "dep_hour",
    "flight_label",
    "is_number",
    "key_id",
    "parsed_date",
    "parsed_int",
    "parsed_number",
    "positive",
    "rounded_six",
    "shortest_decimal",
    "six_decimals",
    "truncated_weight",
    "two_decimals",
]
