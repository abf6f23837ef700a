"""Column expressions shared by the operators (all Spark built-ins)."""

from relpairs.functions.keyed import HASH_SPACE, keyed_uniform
from relpairs.functions.text import (
    PAIR_SEPARATOR,
    char_length,
    is_blank,
    is_digit_id,
    pair_text,
    trim_spaces,
)

__all__ = [
    "HASH_SPACE",
    "keyed_uniform",
    "PAIR_SEPARATOR",
    "char_length",
    "is_blank",
    "is_digit_id",
    "pair_text",
    "trim_spaces",
]
