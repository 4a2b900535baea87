"""Spark SQL text for literals and names, for expressions built from small tables.

A routing expression over a whole tree is one SQL CASE text handed to
``F.expr``: one call into the JVM instead of one per node and literal.
"""

from __future__ import annotations


def ident(name: str) -> str:
    """A column name as a quoted identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value, sql_type: str | None = None) -> str:
    """A Python value as a Spark SQL literal, cast to ``sql_type`` if given."""
    if value is None:
        text = "NULL"
    elif isinstance(value, bool):
        text = "true" if value else "false"
    elif isinstance(value, int):
        text = str(value)
    elif isinstance(value, float):
        text = repr(value)
    elif isinstance(value, (list, tuple)):
        text = "array(" + ", ".join(literal(v) for v in value) + ")"
    else:
        text = "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"CAST({text} AS {sql_type})" if sql_type else text


def as_text(name: str) -> str:
    """A column's value as the text used in domains."""
    return f"CAST({ident(name)} AS STRING)"
