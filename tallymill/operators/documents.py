"""Assemble pages into printable HTML documents.

Each page is a row, rendered in SQL from a bounded number of points or lines. Page numbers are
per-group row numbers, and very long documents are split into multiple volumes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallymill.functions.html import escape_html, template
from tallymill.operators import charts
from tallymill.operators.columns import with_sql_columns, alias_exprs
from tallymill.operators.groups import Groups, per_group
from tallymill.operators.joins import HotGroups

PAGES_PER_VOLUME = 2000

_STYLE = """
body { font: 14px system-ui, sans-serif; color: #0b0b0b; background: white }
body { max-width: 760px; margin: auto; font-variant-numeric: tabular-nums }
section { break-after: page; padding: 16px 0 }
footer { color: #52514e; text-align: right; margin-top: 16px }
table { border-collapse: collapse; width: 100%; margin-bottom: 24px }
th, td { border-bottom: 1px solid #e1e0d9; padding: 4px 8px; text-align: right }
th:first-child, td:first-child { text-align: left }
.share { width: 240px; height: 12px }
"""

_DOCUMENT = (
    '<!DOCTYPE html><html lang="en"><head><meta charset="utf-8"/>'
    "<title>{subject} {name}, volume {volume}</title><style>{style}</style></head>"
    "<body>{body}</body></html>"
)


def assemble_documents(
    pages: DataFrame,
    subject: str,
    key: str,
    order: Sequence[str],
    long: HotGroups,
    pages_per_volume: int = PAGES_PER_VOLUME,
) -> DataFrame:
    """Concatenate the pages' ``markup`` into one document per ``key`` value and ``volume``.

    Each output row has a page count (``pages``), a ``file_path`` prefixed with ``subject``,
    ``content`` and ``size_bytes``.
    """

    def build_volumes(df: DataFrame, groups: Groups) -> DataFrame:
        numbered_df = with_sql_columns(
            groups.position(df, "page_no", start=1),
            volume=f"(page_no - 1) DIV {int(pages_per_volume)} + 1",
            markup=template(
                "<section>{markup}<footer>Page {page_no}</footer></section>"
            ),
        )
        body_expr = "array_join(sort_array(collect_list(struct(page_no, markup))).markup, '\\n')"
        return numbered_df.groupBy(key, "volume").agg(
            *alias_exprs(pages="count(*)", body=body_expr)
        )

    html_expr = template(
        _DOCUMENT,
        subject=f"'{subject.title()}'",
        name=escape_html(f"string({key})"),
        style=f"'{_STYLE}{charts.STYLE}'",
    )
    path_expr = template(
        subject + "-{name}{suffix}.html",
        name=f"url_encode(string({key}))",
        suffix="if(volume > 1, '~' || volume, '')",
    )
    volumes_df = per_group(pages, [key], order, build_volumes, long)
    files_df = with_sql_columns(
        volumes_df, file_path=path_expr, content=f"binary({html_expr})"
    ).drop("body")
    return with_sql_columns(files_df, size_bytes="bigint(octet_length(content))")
