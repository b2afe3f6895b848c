"""Column expressions shared by the operators."""

from kiln.functions.parse import (
    parse_id_list,
    parse_long,
    parse_long_strict,
    parse_money,
    split_fields,
)

__all__ = [
    "parse_id_list",
    "parse_long",
    "parse_long_strict",
    "parse_money",
    "split_fields",
]
