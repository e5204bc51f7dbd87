"""SQL expressions that build HTML, so pages are rendered on the executors."""

from __future__ import annotations

import string


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def template(text: str, **fields: str) -> str:
    """Build SQL that replaces each ``{name}`` in ``text`` with ``fields[name]``, defaulting to that column."""
    parts = []
    for literal_text, name, _, _ in string.Formatter().parse(text):
        parts += [_sql_literal(literal_text)] if literal_text else []
        parts += [f"string({fields.get(name, name)})"] if name else []
    return f"concat({', '.join(parts)})"


def escape_html(text: str) -> str:
    return f"replace(replace(replace({text}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"


def number(value: str) -> str:
    """Format a number with thousands separators and up to three decimals; render null as a dash."""
    return f"coalesce(format_number({value}, '#,##0.###'), '–')"


def render_each(items: str, lambda_params: str, markup: str) -> str:
    """Render ``markup`` for each array element and concatenate the results, skipping nulls."""
    return f"array_join(transform({items}, {lambda_params} -> {markup}), '')"


def table(items: str, columns: dict[str, str]) -> str:
    """Render a table with one row per array element ``r``; ``columns`` maps headings to cell expressions."""
    header_cells = "".join(f"<th>{heading}</th>" for heading in columns)
    row = template(
        "<tr><td>{cells}</td></tr>",
        cells=f"concat_ws('</td><td>', {', '.join(columns.values())})",
    )
    return template(
        f"<table><tr>{header_cells}</tr>{{rows}}</table>",
        rows=render_each(items, "r", row),
    )
