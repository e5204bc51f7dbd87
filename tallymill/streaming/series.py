"""Streaming jobs for sheet rows: date parsing, series statistics and anomaly alerts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.moments import (
    MOMENTS_TYPE,
    merge_moments,
    compute_moments,
    z_score,
)
from tallymill.operators import date_layouts, sheets
from tallymill.operators.columns import (
    with_column_no_pushdown,
    with_sql_columns,
    alias_exprs,
)
from tallymill.operators.detectors import MovingAverage, ZScore, exceeds
from tallymill.operators.groups import Groups, per_group
from tallymill.operators.joins import (
    HotGroups,
    Lookup,
    null_safe_join,
    skew_join,
    union_all,
)
from tallymill.operators.ranking import top_n_per_group
from tallymill.operators.series import estimate_statistics
from tallymill.operators.upserts import add_to_totals
from tallymill.plans.inputs import POINT, SERIES
from tallymill.scratch import cached, materialize
from tallymill.sources.keyed_table import KeyedTable, hash_partitioning
from tallymill.sources.outputs import run_concurrently
from tallymill.streaming.feed import DEFAULT_BATCHES, Feed

_POINT_KEY = "sheet_id bigint, series string, row_id bigint"
_BY_SHEET = hash_partitioning("sheet_id")


def stream_sheet_dates(
    spark: SparkSession,
    data_dir: str | None = None,
    target: str | None = None,
    folder: str | None = None,
    batches: int = DEFAULT_BATCHES,
    free_form: bool = False,
) -> DataFrame:
    """Parse dates with each sheet's inferred layout, reparsing stored rows when the layout changes.

    A day-first sheet is treated as month-first until a day above 12 arrives. ``fits`` stores four
    counts per sheet, so inference does not need earlier rows. Only sheets whose layout changed in
    the batch are read back from ``dates``, and only rows whose date changed are rewritten.
    The result matches ``infer_sheet_dates`` regardless of arrival order.
    """
    feed = Feed(spark, "mine_rows", data_dir, target, folder, batches)
    sheet_key = ["sheet_id"]
    counts_schema = ", ".join(
        f"{name} bigint" for name in (*sheet_key, *date_layouts.COUNT_COLUMNS)
    )
    counts_table = KeyedTable(
        spark,
        feed.output.path("fits"),
        counts_schema,
        sheet_key,
        partition_by=_BY_SHEET,
    )
    dates_table = KeyedTable(
        spark,
        feed.output.path("dates"),
        "row_id bigint, sheet_id bigint, date_text string, measured_at timestamp_ntz",
        [*sheet_key, "row_id"],
        partition_by=_BY_SHEET,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = materialize(
            date_layouts.count_layout_matches(batch_df, sheet_key, free_form)
        )
        stored_counts = counts_table.read(
            matching=batch_counts.select(*sheet_key), before=batch_id
        )
        old_layouts = date_layouts.choose_layouts(stored_counts, sheet_key)
        new_layouts = date_layouts.choose_layouts(
            add_to_totals(counts_table, batch_counts, batch_id), sheet_key
        )
        changed_sheets = materialize(
            null_safe_join(
                old_layouts, new_layouts, [*sheet_key, "layout"], "left_anti"
            ).select(*sheet_key)
        )
        stored_df = dates_table.read(matching=changed_sheets, before=batch_id)
        combined_df = union_all(
            batch_df, stored_df.withColumnRenamed("measured_at", "stored")
        )
        parsed_df = date_layouts.parse_dates(
            combined_df, new_layouts, sheet_key, free_form
        )
        dates_table.commit(
            parsed_df.filter("version IS NULL OR NOT measured_at <=> stored"), batch_id
        )

    feed.for_each_batch(
        feed.rows.select("row_id", *sheet_key, "date_text"), process_batch
    )
    feed.run()
    layouts = feed.output.write(
        "layouts", date_layouts.choose_layouts(counts_table.read(), sheet_key)
    )
    result_df = date_layouts.with_layouts(dates_table.read(), layouts, sheet_key)
    return result_df.select("row_id", *sheet_key, "layout", "ambiguous", "measured_at")


def stream_series_statistics(
    spark: SparkSession,
    data_dir: str | None = None,
    target: str | None = None,
    folder: str | None = None,
    batches: int = DEFAULT_BATCHES,
    rank_error: float = 0.01,
) -> DataFrame:
    """Update ``statistics`` for each series, keeping its moments and a quantile sketch as state."""
    feed = Feed(spark, "mine_rows", data_dir, target, folder, batches)
    stats = estimate_statistics(sheets.points(feed.rows), SERIES, rank_error).drop(
        "iqr"
    )
    table = KeyedTable(spark, feed.output.path("statistics"), stats.schema, SERIES)
    feed.upsert_into(table, stats)
    feed.run()
    return table.read().drop("version")


def stream_zscore_alerts(
    spark: SparkSession,
    data_dir: str | None = None,
    target: str | None = None,
    folder: str | None = None,
    batches: int = DEFAULT_BATCHES,
    limit: float = 2.0,
    min_history: int = 7,
) -> DataFrame:
    """Compute each reading's z-score against earlier arrivals and append outliers to ``alerts``.

    The ``history`` table summarizes each series in a five-field moments struct. This is merged
    with running moments within the batch, so a burst from one series is split like any other
    skewed group. Files must arrive in the order of their rows' ``received_at``.
    """
    alert_condition = (
        f"past.n >= {int(min_history)} AND {exceeds('abs(z)', ZScore(limit).limit)}"
    )
    feed = Feed(spark, "mine_rows", data_dir, target, folder, batches, in_order=True)
    history_table = KeyedTable(
        spark,
        feed.output.path("history"),
        f"sheet_id bigint, series string, stored {MOMENTS_TYPE}",
        SERIES,
        partition_by=_BY_SHEET,
    )
    alerts_table = KeyedTable(
        spark,
        feed.output.path("alerts"),
        f"{_POINT_KEY}, value double, history_count bigint, z double",
        POINT,
    )

    def detect_outliers(points: DataFrame, groups: Groups) -> DataFrame:
        points = groups.moments(points, "earlier", "value", inclusive=False)
        points = with_column_no_pushdown(
            points, "past", merge_moments("stored", "earlier")
        )
        return with_sql_columns(
            points, history_count="past.n", z=z_score("value", "past")
        ).filter(alert_condition)

    def process_batch(points: DataFrame, batch_id: int) -> None:
        hot_groups = HotGroups.find(points, SERIES)
        stored_moments = history_table.read(
            matching=points.select(*SERIES), before=batch_id
        )
        points_with_history = skew_join(points, stored_moments, SERIES, hot=hot_groups)
        new_alerts = per_group(
            points_with_history,
            SERIES,
            ["received_at", "row_id"],
            detect_outliers,
            hot_groups,
        )
        batch_moments = points.groupBy(*SERIES).agg(
            *alias_exprs(added=compute_moments("value"))
        )
        merged_moments = with_sql_columns(
            null_safe_join(batch_moments, stored_moments, SERIES, "left"),
            stored=merge_moments("stored", "added"),
        )
        run_concurrently(
            spark,
            [
                partial(alerts_table.commit, new_alerts, batch_id),
                partial(history_table.commit, merged_moments, batch_id),
            ],
        )

    readings = sheets.points(feed.rows).filter("value IS NOT NULL").drop("measured_at")
    feed.for_each_batch(readings, process_batch)
    feed.run()
    return alerts_table.read().drop("version")


def stream_moving_average_alerts(
    spark: SparkSession,
    data_dir: str | None = None,
    target: str | None = None,
    folder: str | None = None,
    batches: int = DEFAULT_BATCHES,
    window: int = 7,
    distance: float = 0.15,
) -> DataFrame:
    """Incrementally update the moving-average ``alerts``, accounting for late-arriving rows.

    Only points whose window contains a new point are re-evaluated; their alerts are inserted,
    updated or deleted. Appending to a series needs only its latest points, stored in ``tails``.
    The ``points`` table is read only for sheets with a late-arriving row.
    """
    detector = MovingAverage(window, distance)
    feed = Feed(spark, "mine_rows", data_dir, target, folder, batches)
    point_schema = f"{_POINT_KEY}, measured_at timestamp_ntz, value double"
    points_table = KeyedTable(
        spark,
        feed.output.path("points"),
        point_schema,
        POINT,
        insert_only=True,
        partition_by=_BY_SHEET,
    )
    tail_schema = (
        "tail array<struct<row_id: bigint, measured_at: timestamp_ntz, value: double>>"
    )
    tail_schema = f"sheet_id bigint, series string, {tail_schema}"
    tails_table = KeyedTable(
        spark, feed.output.path("tails"), tail_schema, SERIES, partition_by=_BY_SHEET
    )
    alerts_table = KeyedTable(
        spark,
        feed.output.path("alerts"),
        f"{point_schema}, average double, distance double",
        POINT,
    )

    def recompute_alerts(points: DataFrame, groups: Groups) -> DataFrame:
        scored_points = groups.trailing(
            detector.mark(points, groups), "point_no", window, affected="max(is_new)"
        )
        alert_changes = scored_points.filter(
            f"affected AND ({detector.flag} OR is_new IS NULL)"
        )
        return with_sql_columns(alert_changes, deleted=f"NOT {detector.flag}")

    def read_window_context(points: DataFrame, batch_id: int) -> DataFrame:
        """Read each series' stored points, starting one window before its first new point."""
        start_ids = points.groupBy(*SERIES).agg(*alias_exprs(start="min(row_id)"))
        stored_tails = tails_table.read(
            matching=points.select(*SERIES), before=batch_id
        )
        stored_tails = materialize(stored_tails.join(start_ids, list(SERIES)))
        late_series = stored_tails.filter("start < array_max(tail.row_id)").select(
            *SERIES, "start"
        )
        late_series = Lookup.measured(late_series)
        stored_points = late_series.join(
            points_table.read(matching=late_series.rows.drop("start"), before=batch_id),
            SERIES,
        )
        return union_all(
            stored_tails.filter("start > array_max(tail.row_id)").selectExpr(
                *SERIES, "inline(tail)"
            ),
            top_n_per_group(
                stored_points.filter("row_id < start"),
                SERIES,
                [F.desc("row_id")],
                window,
            ),
            stored_points.filter("row_id > start"),
        ).select(*points_table.schema.names)

    def process_batch(points: DataFrame, batch_id: int) -> None:
        with cached(
            union_all(
                with_sql_columns(points, is_new="true"),
                read_window_context(points, batch_id),
            )
        ) as combined_df:
            latest_points = top_n_per_group(
                combined_df, SERIES, [F.desc("row_id")], window
            ).groupBy(*SERIES)
            changes = {
                alerts_table: per_group(
                    combined_df, SERIES, ["row_id"], recompute_alerts
                ),
                tails_table: latest_points.agg(
                    *alias_exprs(
                        tail="collect_list(struct(row_id, measured_at, value))"
                    )
                ),
                points_table: points,
            }
            commits = [
                partial(table.commit, df, batch_id) for table, df in changes.items()
            ]
            run_concurrently(spark, commits)

    feed.for_each_batch(sheets.points(feed.rows.drop("received_at")), process_batch)
    feed.run()
    return alerts_table.read().drop("version")
