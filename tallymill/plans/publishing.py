"""Jobs that publish tables subject to data quality rules and report violation counts per rule."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.constraints import (
    Check,
    IntegerRange,
    PrimaryKey,
    NotNull,
    ForeignKey,
    Rules,
)
from tallymill.sources.checked_tables import (
    AuditResult,
    publish_if_valid,
    publish_with_quarantine,
)
from tallymill.sources.outputs import Output, run_concurrently
from tallymill.sources.tables import read_table, table_path

DECLARED_RULES = {
    "shop_orders": {
        "key": PrimaryKey(["order_id"]),
        "not_null": NotNull(["user_id", "book_id"]),
        "range": IntegerRange("quantity", 1, 9999),
    },
    "shop_books": {
        "key": PrimaryKey(["dataset", "book_id"]),
        "not_null": NotNull(["pub_year"]),
        "range": IntegerRange("pub_year", -9999, 9999),
    },
    "digit_samples": {
        "key": PrimaryKey(["sample_id"]),
        "not_null": NotNull(["pixels", "label"]),
        "range": IntegerRange("label", 0, 9),
    },
}

_REPORT = pa.struct(
    {
        "table_name": pa.string(),
        "rule": pa.string(),
        "violations": pa.int64(),
        "input_rows": pa.int64(),
        "published": pa.bool_(),
        "published_rows": pa.int64(),
    }
)


def _build_audit_report(
    spark: SparkSession, audits: Mapping[str, AuditResult]
) -> DataFrame:
    report_rows = [
        (
            table_name,
            rule,
            violation_count,
            input_count,
            published_count is not None,
            published_count,
        )
        for table_name, (input_count, violations, published_count) in audits.items()
        for rule, violation_count in violations.items()
    ]
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(report_rows, _REPORT))
    )


def _parse_rules(
    spark: SparkSession,
    key: str,
    not_null: str,
    ranges: str,
    check: str,
    references: str,
) -> Rules:
    rules = {}
    if key:
        rules["key"] = PrimaryKey(key.split(","))
    if not_null:
        rules["not_null"] = NotNull(not_null.split(","))
    for spec in filter(None, ranges.split(",")):
        if not (match := re.fullmatch(r"(.+)=(-?[0-9]+)\.\.(-?[0-9]+)", spec)):
            raise ValueError(f"a range is written like quantity=1..9999, not {spec}")
        rules[f"range {spec}"] = IntegerRange(match[1], int(match[2]), int(match[3]))
    if check:
        rules["check"] = Check(check)
    for spec in filter(None, references.split("|")):
        if not (match := re.fullmatch(r"([^=]+)=(.+?)(?:\(([^()]+)\))?", spec)):
            raise ValueError(
                f"a reference is written like user_id=/data/users(id), not {spec}"
            )
        parent_df = spark.read.parquet(match[2])
        parent_cols = match[3].split(",") if match[3] else ()
        rules[f"reference {spec}"] = ForeignKey(
            match[1].split(","), parent_df, parent_cols
        )
    if not rules:
        raise ValueError("declare at least one rule")
    return rules


def publish_table(
    spark: SparkSession,
    source: str,
    target: str,
    key: str = "",
    not_null: str = "",
    ranges: str = "",
    check: str = "",
    references: str = "",
    quarantine: float | None = None,
    order_by: str = "",
) -> DataFrame:
    """Publish the Parquet table ``source`` as the new table ``target`` if it passes validation.

    ``key`` and ``not_null`` are comma-separated column lists. ``ranges`` is a comma-separated list
    of entries like ``quantity=1..9999``. ``check`` is a SQL condition. ``references`` is a
    ``|``-separated list of foreign keys like ``shop,user_id=/data/users(shop,id)``. Returns the
    violation count for each rule.

    If ``quarantine`` is set, up to that fraction of the rows may violate a rule. ``target`` then
    contains two tables: ``rows`` for valid rows and ``quarantine`` for the rest. For duplicate
    keys, the row that sorts first by ``order_by`` is kept.
    """
    source_df = spark.read.parquet(source)
    rules = _parse_rules(spark, key, not_null, ranges, check, references)
    if quarantine is None:
        return _build_audit_report(
            spark, {source: publish_if_valid(source_df, rules, target)}
        )
    order_cols = order_by.split(",") if order_by else ()
    return _build_audit_report(
        spark,
        {
            source: publish_with_quarantine(
                source_df, rules, target, order_cols, quarantine
            )
        },
    )


def sound_orders_publish(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the raw orders that pass validation and reference an existing account and book.

    Orders are deduplicated by keeping the earliest received. Creates ``shop_orders`` with the
    tables ``rows`` and ``quarantine``, and returns the quarantined orders with their violations.
    """
    rules = DECLARED_RULES["shop_orders"] | {
        "known_user": ForeignKey(
            ["dataset", "user_id"], read_table(spark, data_dir, "shop_users")
        ),
        "known_book": ForeignKey(
            ["dataset", "book_id"], read_table(spark, data_dir, "shop_books")
        ),
    }
    path = Output(spark, target, "sound_orders_publish").path("shop_orders")
    publish_with_quarantine(
        read_table(spark, data_dir, "shop_orders"), rules, path, ["received_at"]
    )
    quarantined_df = spark.read.parquet(f"{path}/quarantine")
    return quarantined_df.select(
        "row.order_id", "row.dataset", "row.received_at", "broken_rules"
    )


def checked_table_publish(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the orders, books and digit samples tables, each only if it passes validation.

    Each table is published atomically and independently of the others. Returns the violation count
    for every rule, including zeros. Raises an error if a table already exists in ``target``.
    """
    output = Output(spark, target, "checked_table_publish")

    def publish(name: str) -> AuditResult:
        source_df = spark.read.parquet(table_path(data_dir, name))
        return publish_if_valid(source_df, DECLARED_RULES[name], output.path(name))

    audits = run_concurrently(
        spark, [partial(publish, name) for name in DECLARED_RULES]
    )
    return _build_audit_report(spark, dict(zip(DECLARED_RULES, audits)))
