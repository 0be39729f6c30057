"""Column expressions shared by the operators (all JVM-side, codegen-friendly)."""

from linecraft.functions.text import (
    TOKEN_PATTERN,
    WORD_CHAR_CLASS,
    ascii_words,
    clean_token,
    format_double,
    is_blank,
    parse_double,
    parse_int,
    path_segment,
    tokens,
)

__all__ = [
    "TOKEN_PATTERN", "WORD_CHAR_CLASS", "ascii_words", "clean_token", "format_double",
    "is_blank", "parse_double", "parse_int", "path_segment", "tokens",
]
