"""Merge a shop's user accounts into customers by phone number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.text import digits_only, null_if_token
from tallymill.operators.columns import with_sql_columns, alias_exprs
from tallymill.operators.groups import Groups, per_group
from tallymill.operators.joins import HotGroups

# Identifies a customer. An account without a phone is keyed by its row id, so it is never merged.
CUSTOMER_KEY = ("dataset", "phone", "lone_row")
CONTACT_COLUMNS = ("full_name", "address", "email")
ACCOUNT_KEY = ("dataset", "user_id")

# A placeholder phone can have any number of accounts. To limit skew, a customer's accounts are
# bucketed into runs by the high bits of their row ids, capping each run at about a million rows.
RUN_KEY = (*CUSTOMER_KEY, "run")
_RUN_BITS = 20


def _first_non_null(name: str, order_by: str) -> str:
    return f"min_by({name}, if({name} IS NULL, NULL, {order_by}))"


def normalize_accounts(users: DataFrame) -> DataFrame:
    """Convert null tokens to null, strip non-digits from phones and add the ``RUN_KEY`` columns."""
    cleaned = {name: null_if_token(F.col(name)) for name in CONTACT_COLUMNS}
    return with_sql_columns(
        users.withColumns(
            cleaned | {"phone": digits_only(null_if_token(F.col("phone")))}
        ),
        lone_row="if(phone IS NULL, row_id, NULL)",
        run=f"shiftright(row_id, {_RUN_BITS})",
    )


def tag_account_values(accounts: DataFrame) -> DataFrame:
    """Tag each account's user id and non-null contact values with their source ``row_id``."""
    tag_exprs = {
        name: f"if({name} IS NULL, NULL, struct(row_id, {name} AS text))"
        for name in CONTACT_COLUMNS
    }
    return with_sql_columns(accounts, account="struct(row_id, user_id)", **tag_exprs)


def fold(
    tagged_accounts: DataFrame, keys: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Aggregate to one row per customer or run, retaining row id tags for incremental merges."""
    agg_exprs = alias_exprs(
        customer_key="min(account.row_id)",
        **{name: f"min({name})" for name in CONTACT_COLUMNS},
        accounts="sort_array(collect_set(account))",
        **extra_aggs,
    )
    return tagged_accounts.groupBy(*keys).agg(*agg_exprs)


def _strip_row_tags(aggregated: DataFrame) -> DataFrame:
    value_exprs = {name: f"{name}.text" for name in CONTACT_COLUMNS}
    return with_sql_columns(
        aggregated, **value_exprs, original_ids="array_compact(accounts.user_id)"
    )


def _select_customer_columns(merged: DataFrame, *extra_cols: str) -> DataFrame:
    return merged.select(
        "customer_key",
        "dataset",
        "phone",
        *CONTACT_COLUMNS,
        "original_ids",
        *extra_cols,
    )


def combine_runs(runs: DataFrame, *extra_cols: str, **extra_aggs: str) -> DataFrame:
    """Merge per-run aggregates into customers, shuffling prebuilt id lists instead of accounts."""
    agg_exprs = alias_exprs(
        customer_key="min(customer_key)",
        **{name: _first_non_null(name, "run") for name in CONTACT_COLUMNS},
        original_ids="flatten(sort_array(collect_list(struct(run, original_ids))).original_ids)",
        **extra_aggs,
    )
    return _select_customer_columns(
        _strip_row_tags(runs).groupBy(*CUSTOMER_KEY, *extra_cols).agg(*agg_exprs),
        *extra_cols,
        *extra_aggs,
    )


def merge_by_runs(accounts: DataFrame, *extra_cols: str) -> DataFrame:
    """Like :func:`merge_accounts`, but treat every phone number as a hot key."""
    return combine_runs(
        fold(tag_account_values(accounts), (*RUN_KEY, *extra_cols)), *extra_cols
    )


def merge_accounts(
    accounts: DataFrame, hot_groups: HotGroups, *extra_cols: str
) -> DataFrame:
    """Return one row per customer with the first non-null contact values and all ids in row order.

    Phones in ``hot_groups`` are sorted and aggregated per run, in parallel. ``extra_cols`` names
    additional columns to retain, which must be constant within a customer.
    """
    non_hot_accounts = tag_account_values(
        hot_groups.outside(accounts) if hot_groups else accounts
    )
    merged = _select_customer_columns(
        _strip_row_tags(fold(non_hot_accounts, (*CUSTOMER_KEY, *extra_cols))),
        *extra_cols,
    )
    if not hot_groups:
        return merged
    return merged.union(merge_by_runs(hot_groups.inside(accounts), *extra_cols))


def get_customer_memberships(accounts: DataFrame) -> DataFrame:
    """Map each account to its customer, for phones whose id list is too large for a single row."""

    def add_membership_columns(df: DataFrame, groups: Groups) -> DataFrame:
        numbered = groups.position(df, "account_no")
        return groups.totals(
            numbered, customer_key="min(row_id)", account_count="count(*)"
        )

    memberships = per_group(
        accounts.select("row_id", "user_id", *CUSTOMER_KEY),
        CUSTOMER_KEY,
        ["row_id"],
        add_membership_columns,
    )
    return memberships.select(
        "row_id", *ACCOUNT_KEY, "customer_key", "account_no", "account_count"
    )


def get_customer_names(accounts: DataFrame) -> DataFrame:
    """Return each customer's key and name. Row size is independent of the number of accounts."""
    name_expr = _first_non_null("full_name", "row_id")
    return accounts.groupBy(*CUSTOMER_KEY).agg(
        *alias_exprs(customer_key="min(row_id)", full_name=name_expr)
    )


def resolve_account_owners(accounts: DataFrame, *extra_cols: str) -> DataFrame:
    """Resolve each user id to a single customer, choosing the smallest phone with nulls last.

    ``extra_cols`` names additional columns to retain, which must be constant for a user id.
    """
    agg_exprs = alias_exprs(
        owner="min(struct(phone IS NULL AS phoneless, phone, lone_row))"
    )
    owners = (
        accounts.filter("user_id IS NOT NULL")
        .groupBy(*ACCOUNT_KEY, *extra_cols)
        .agg(*agg_exprs)
    )
    return owners.select(*ACCOUNT_KEY, "owner.phone", "owner.lone_row", *extra_cols)


def count_customers(accounts: DataFrame) -> DataFrame:
    """Count each shop's accounts (``user_rows``) and deduplicated customers (``unique_users``)."""
    account_counts = accounts.groupBy(*CUSTOMER_KEY).count()
    return account_counts.groupBy("dataset").agg(
        *alias_exprs(user_rows="sum(count)", unique_users="count(*)")
    )
