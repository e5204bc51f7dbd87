"""Declarative table constraints and validation of rows against them."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tallymill.operators.columns import column_named, alias_exprs
from tallymill.operators.joins import Lookup
from tallymill.scratch import materialize


class RowRule(ABC):
    """A constraint that is evaluated on each row independently."""

    @abstractmethod
    def is_broken(self, df: DataFrame) -> Column:
        """Return a predicate that is true for rows that violate the rule."""


@dataclass(frozen=True)
class NotNull(RowRule):
    """Require all ``columns`` to be non-null. The strings ``''`` and ``'NULL'`` pass."""

    columns: Sequence[str]

    def is_broken(self, df):
        return reduce(or_, (column_named(name).isNull() for name in self.columns))


@dataclass(frozen=True)
class IntegerRange(RowRule):
    """Require the column to be null or an integer between ``low`` and ``high``, inclusive.

    Strings must contain only ASCII digits, with an optional leading minus sign.
    """

    column: str
    low: int
    high: int

    def __post_init__(self):
        if self.low > self.high:
            raise ValueError(
                f"no value of {self.column} lies from {self.low} to {self.high}"
            )

    def is_broken(self, df):
        value = number = column_named(self.column)
        data_type = df.select(value).schema[0].dataType
        if isinstance(data_type, StringType):
            number = F.when(
                value.rlike(r"^-?[0-9]++\z"), value.try_cast("decimal(38,0)")
            )
        elif not isinstance(data_type, NumericType):
            raise ValueError(
                f"{self.column} is a {data_type.simpleString()}, which has no range"
            )
        low, high = (F.expr(str(int(bound))) for bound in (self.low, self.high))
        is_valid = number.between(low, high) & (number % 1 == 0)
        return value.isNotNull() & ~is_valid.eqNullSafe(True)


@dataclass(frozen=True)
class Check(RowRule):
    """A SQL CHECK constraint. As in a database, rows pass if the condition evaluates to null."""

    condition: str

    def is_broken(self, df):
        return ~F.expr(self.condition)


def _parts(columns: Sequence[str]) -> list[Column]:
    return [column_named(name).alias(f"part_{i}") for i, name in enumerate(columns)]


def _count_by_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per key, skipping keys with nulls. Counts are pre-aggregated before shuffling."""
    return df.filter(~NotNull(columns).is_broken(df)).groupBy(*_parts(columns)).count()


class KeyRule(ABC):
    """A constraint on ``columns`` that can only be evaluated by comparing against other rows."""

    columns: Sequence[str]

    @abstractmethod
    def is_broken(self, df: DataFrame) -> Column:
        """Return a predicate for rows that violate the rule regardless of any other row."""

    @abstractmethod
    def further_violations(self, df: DataFrame) -> int:
        """Count violating rows not caught by :meth:`is_broken`, reading only the key columns."""


@dataclass(frozen=True)
class PrimaryKey(KeyRule):
    """Require the columns to be non-null and to uniquely identify each row.

    For each duplicate key, all rows but one count as violations.
    """

    columns: Sequence[str]

    def is_broken(self, df):
        return NotNull(self.columns).is_broken(df)

    def further_violations(self, df):
        return (
            _count_by_key(df, self.columns)
            .selectExpr("nvl(sum(count - 1), 0)")
            .first()[0]
        )


@dataclass(frozen=True)
class ForeignKey(KeyRule):
    """Require ``columns`` to match the ``parent_columns`` of a row in ``parent``.

    ``parent_columns`` defaults to ``columns`` and need not be a unique key. As in a database, a row
    with a null in any key column passes.
    """

    columns: Sequence[str]
    parent: DataFrame
    parent_columns: Sequence[str] = ()

    def __post_init__(self):
        if len(self.parent_columns) not in (0, len(self.columns)):
            raise ValueError(
                f"{list(self.columns)} cannot refer to {list(self.parent_columns)}"
            )

    def is_broken(self, df):
        return F.lit(False)

    def unknown(self, keys: DataFrame) -> DataFrame:
        """Return keys missing from the parent. Both sides of the anti join have distinct keys."""
        parent_keys = self.parent.select(
            *_parts(self.parent_columns or self.columns)
        ).distinct()
        return keys.join(parent_keys, parent_keys.columns, "left_anti")

    def further_violations(self, df):
        orphans = self.unknown(_count_by_key(df, self.columns))
        return orphans.selectExpr("nvl(sum(count), 0)").first()[0]


# A table's rules, keyed by the name used to report violations.
Rules = Mapping[str, RowRule | KeyRule]


def _append_violation(df: DataFrame, rule_name: str, is_violation: Column) -> DataFrame:
    appended = F.when(is_violation, F.array_append("broken_rules", rule_name))
    return df.withColumn(
        "broken_rules", appended.otherwise(F.col("broken_rules"))
    ).drop("found")


def validate_rows(
    df: DataFrame, rules: Rules, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return each ``row`` as a struct with a sorted, possibly empty array of ``broken_rules``.

    Key constraints are checked last, one at a time. Among otherwise valid rows with the same key,
    the first by ``order_by`` stays valid, so an invalid row never displaces a valid one. Nulls sort
    first, a content hash breaks ties, and only one of a set of exact duplicates is valid.

    The input is computed once. Only keys are shuffled, after partial aggregation, unless there are
    too many violating keys to broadcast; in that case hot keys are joined separately.
    """
    key_cols = {
        name: f"key_{i}"
        for i, name in enumerate(rules)
        if isinstance(rules[name], KeyRule)
    }

    def build_key_struct(columns: Sequence[str]) -> Column:
        return F.when(~NotNull(columns).is_broken(df), F.struct(*_parts(columns)))

    row_violations = F.array(
        *(F.when(rule.is_broken(df), name) for name, rule in rules.items())
    )
    tiebreakers = alias_exprs(
        digest="xxhash64(to_json(struct(*)))", copy="monotonically_increasing_id()"
    )
    validated = materialize(
        df.select(
            F.struct("*").alias("row"),
            F.array_compact(row_violations).cast("array<string>").alias("broken_rules"),
            F.struct(*_parts(order_by), *tiebreakers).alias("rank"),
            *(
                build_key_struct(rules[name].columns).alias(key)
                for name, key in key_cols.items()
            ),
        )
    )
    for name in sorted(key_cols, key=lambda name: isinstance(rules[name], PrimaryKey)):
        rule, key = rules[name], key_cols[name]
        keyed = validated.filter(F.isnotnull(key))
        is_valid = F.size("broken_rules") == 0
        if isinstance(rule, ForeignKey):
            orphan_keys = rule.unknown(keyed.select(f"{key}.*").distinct())
            violating_keys = orphan_keys.selectExpr(
                f"struct(*) AS {key}", "true AS found"
            )
            is_violation = F.col("found")
        else:
            groups = keyed.filter(is_valid).groupBy(key)
            violating_keys = groups.agg(
                *alias_exprs(found="if(count(*) > 1, min(rank), NULL)")
            ).dropna()
            is_violation = is_valid & (F.col("rank") != F.col("found"))
        validated = _append_violation(
            Lookup.of(violating_keys).join(validated, [key], "left"), name, is_violation
        )
    return validated.select("row", F.sort_array("broken_rules").alias("broken_rules"))
