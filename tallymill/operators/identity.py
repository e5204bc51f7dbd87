"""Identity resolution: link accounts transitively through shared phones and emails."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.operators.components import connected_components
from tallymill.operators.groups import per_group
from tallymill.operators.joins import HotGroups, skew_join
from tallymill.scratch import materialize


def _with_first_row(
    df: DataFrame, contact_col: str, hot_key_source_df: DataFrame
) -> DataFrame:
    keys = ["dataset", contact_col]
    agg_exprs = {f"{contact_col}_row": "min(row_id)"}
    hot = HotGroups.find(hot_key_source_df, keys)
    return per_group(
        df,
        keys,
        [],
        lambda subset_df, groups: groups.totals(subset_df, **agg_exprs),
        hot,
    )


def find_identity_clusters(accounts_df: DataFrame) -> DataFrame:
    """Return each normalized account with its cluster key (lowest row id) and cluster size.

    Each phone or email is a vertex identified by the first row that has it, so an account adds just
    one edge, from its phone to its email, regardless of how many accounts share either.
    """
    contacts_df = accounts_df.selectExpr(
        "row_id",
        "dataset",
        "user_id",
        "if(phone != '', phone, concat('#', row_id)) AS phone",
        "if(contains(email, '@'), lower(trim(email)), concat('#', row_id)) AS email",
    )
    edges_df = _with_first_row(
        _with_first_row(contacts_df, "phone", contacts_df), "email", contacts_df
    )
    edges_df = materialize(edges_df.drop("phone", "email"))
    components_df = connected_components(
        edges_df.selectExpr("phone_row AS a", "email_row AS b")
    )
    labelled_df = skew_join(
        edges_df, components_df.toDF("phone_row", "label"), ["phone_row"]
    )
    members_df = materialize(
        labelled_df.selectExpr(
            "row_id", "dataset", "user_id", "coalesce(label, phone_row) AS label"
        )
    )
    agg_exprs = {"cluster_key": "min(row_id)", "cluster_size": "count(*)"}
    clusters_df = per_group(
        members_df,
        ["label"],
        [],
        lambda subset_df, groups: groups.totals(subset_df, **agg_exprs),
    )
    return clusters_df.drop("label")
