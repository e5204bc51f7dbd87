"""Publish tables with data quality checks: either all-or-nothing, or quarantining invalid rows."""

from __future__ import annotations

import posixpath
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.constraints import KeyRule, Rules, validate_rows
from tallymill.sources import filesystem
from tallymill.sources.outputs import Output


class AuditResult(NamedTuple):
    input_rows: int
    # Number of violating rows per rule. A row may violate several rules.
    violations: dict[str, int]
    # Row count of the published table; None if nothing was published.
    published_rows: int | None = None


def _write_and_audit(df: DataFrame, rules: Rules, staging_path: str) -> AuditResult:
    """Write ``df`` to ``staging_path`` and count the violations of each rule.

    Row rules are observed during the write, and key rules are checked on the staged key columns.
    The input is therefore computed once, and the audit covers exactly what would be published.
    """
    violation_conditions = (rule.is_broken(df) for rule in rules.values())
    count_exprs = (
        F.count_if(condition).alias(str(i))
        for i, condition in enumerate(violation_conditions)
    )
    observation = Observation()
    df.observe(observation, F.count("*").alias("rows"), *count_exprs).write.parquet(
        staging_path
    )
    metrics = observation.get
    staged_df = df.sparkSession.read.schema(df.schema).parquet(staging_path)
    violations = {name: metrics[str(i)] for i, name in enumerate(rules)}
    for name, rule in rules.items():
        if isinstance(rule, KeyRule):
            violations[name] += rule.further_violations(staged_df)
    return AuditResult(metrics["rows"], violations)


def _create_staging_folder(
    spark: SparkSession, path: str
) -> AbstractContextManager[str]:
    if filesystem.exists(spark, path):
        raise FileExistsError(f"{path} already exists and will not be overwritten")
    return filesystem.temporary_folder(
        spark, posixpath.dirname(filesystem.qualify_path(spark, path))
    )


def publish_if_valid(df: DataFrame, rules: Rules, path: str) -> AuditResult:
    """Publish ``df`` unchanged as a Parquet table at ``path`` if no row violates a rule.

    Rows are staged in a hidden folder next to ``path`` and published with a single rename. On a
    violation or error the staging folder is removed, so the call is safe to retry.
    An existing table is never overwritten.
    """
    spark = df.sparkSession
    with _create_staging_folder(spark, path) as folder:
        audit = _write_and_audit(df, rules, f"{folder}/rows")
        if any(audit.violations.values()):
            return audit
        filesystem.rename(spark, f"{folder}/rows", path)
    return audit._replace(
        published_rows=spark.read.schema(df.schema).parquet(path).count()
    )


def publish_with_quarantine(
    df: DataFrame,
    rules: Rules,
    path: str,
    order_by: Sequence[str] = (),
    max_rejected: float = 1.0,
) -> AuditResult:
    """Publish valid rows unchanged to ``path/rows`` and invalid rows to ``path/quarantine``.

    :func:`constraints.validate_rows` determines which table each input row goes to, so ``rows``
    satisfies all the rules. If the quarantined fraction exceeds ``max_rejected``, the whole batch
    is rejected. Both tables are published atomically or not at all, as in
    :func:`publish_if_valid`.
    """
    if not 0 <= max_rejected <= 1:
        raise ValueError("max_rejected is a share from 0 to 1")
    spark = df.sparkSession
    with _create_staging_folder(spark, path) as folder:
        validated_df = validate_rows(df, rules, order_by)
        is_valid = F.size("broken_rules") == 0
        staging = Output(spark, f"{folder}/tables")
        valid_df, quarantine_df = staging.write_all(
            rows=validated_df.filter(is_valid).select("row.*"),
            quarantine=validated_df.filter(~is_valid),
        ).values()
        count_exprs = (
            F.count_if(F.array_contains("broken_rules", name)) for name in rules
        )
        valid_count, (rejected_count, *violations) = (
            valid_df.count(),
            quarantine_df.agg(F.count("*"), *count_exprs).first(),
        )
        audit = AuditResult(valid_count + rejected_count, dict(zip(rules, violations)))
        if rejected_count > max_rejected * audit.input_rows:
            return audit
        filesystem.rename(spark, staging.folder, path)
    return audit._replace(published_rows=valid_count)
