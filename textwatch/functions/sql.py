"""Helpers that spell the library's constants in portable SQL text (used by reference
queries that restate jobs in plain SQL)."""

from __future__ import annotations

from collections.abc import Sequence

from textwatch.functions.text import WHITESPACE


def sql_string(s: str) -> str:
    """A single-quoted SQL literal (quotes doubled)."""
    return "'" + s.replace("'", "''") + "'"


# The 29 white-space code points as a SQL expression built from chr() calls.
WHITESPACE_SQL = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)


def sql_list(words: Sequence[str]) -> str:
    return "[" + ", ".join(sql_string(w) for w in words) + "]"
