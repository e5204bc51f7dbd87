"""Check jobs against hand-computed results for one small shop and sheet. All people are fictional."""

import math
from datetime import date, datetime

import pytest

from tallymill.plans import merges, outliers, sales
from tallymill.streaming import sales as sales_streams
from tallymill.streaming import series as series_streams
from tests.support import assert_rows, write_table

EARLY = datetime(2024, 3, 3)
LATE = datetime(2025, 2, 1)
FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)

# row_id, user_id, name, phone, arrival. Rows 1 and 2 are one customer; 3 and 4 have no phone.
USERS = [
    (1, 7, "Ann", "555-01", LATE),
    (2, 8, "A. Lee", "(555) 01", EARLY),
    (3, 9, "Bo", None, EARLY),
    (4, 6, "Cy", "N/A", LATE),
]
# row_id, book_id, title, author. Row 3 duplicates row 1 under a different book_id.
BOOKS = [
    (1, 10, "One", "Y, X"),
    (2, 11, "Two", "X,Y"),
    (3, 12, "One", "Y, X"),
    (4, 13, "Three", "X"),
]
# order_id, user_id, book_id, quantity, price, time, arrival. Order 1 supersedes 2; 3 is duplicated.
ORDERS = [
    (1, 7, 10, 1, "$10", "2024-03-01", LATE),
    (2, 7, 10, 9, "$10", "2024-03-01", EARLY),
    *[(3, 8, 11, 2, "€5", "2024-03-01", EARLY)] * 2,
    (4, 9, 12, 3, "$1", "2024-03-02", EARLY),
    (5, 9, 13, 4, "free", "soon", EARLY),
    (6, 99, 13, 1, "$7", "2024-03-02", LATE),
]
# Mine A has mean 11 and variance 1 over its first seven readings, and then a spike.
READINGS = [10, 12, 10, 12, 10, 12, 11, 31]

EXAMPLES = {
    sales.customer_accounts: [
        (1, "S", 7, 1, 0, 2),
        (2, "S", 8, 1, 1, 2),
        (3, "S", 9, 3, 0, 1),
        (4, "S", 6, 4, 0, 1),
    ],
    sales.customer_spending: [
        (1, "S", "Ann", 2, 22, FIRST, FIRST, 1),
        (3, "S", "Bo", 2, 3, SECOND, SECOND, 2),
        (4, "S", "Cy", 0, 0, None, None, 3),
    ],
    sales.author_set_sales: [("S", "X, Y", 2, 3, 22), ("S", "X", 1, 5, 7)],
    sales.author_ranking: [("S", 1, "X", 8, 29), ("S", 2, "Y", 3, 22)],
    sales.pooled_book_sales: [
        (1, "S", 10, "One", [10, 12], 4, 13),
        (2, "S", 11, "Two", [11], 2, 12),
        (4, "S", 13, "Three", [13], 5, 7),
    ],
    sales.shop_data_quality: [("S", 4, 3, 4, 3, 7, 1, 5, 1, 1, 1, 1)],
    merges.orders_upsert: [
        (1, "S", 7, 10, FIRST, 1, 10, "replaced", 2),
        (3, "S", 8, 11, FIRST, 2, 12, "unchanged", None),
        (4, "S", 9, 12, SECOND, 3, 3, "unchanged", None),
        (5, "S", 9, 13, None, 4, None, "unchanged", None),
        (6, "S", 99, 13, SECOND, 1, 7, "inserted", None),
    ],
    merges.customers_upsert: [
        (1, "S", "55501", "Ann", None, None, [7, 8], "updated"),
        (3, "S", None, "Bo", None, None, [9], "unchanged"),
        (4, "S", None, "Cy", None, None, [6], "inserted"),
    ],
    merges.revenue_restatement: [
        ("S", FIRST, 2, 2, 102, 22),
        ("S", SECOND, 1, 2, 3, 10),
    ],
    sales_streams.stream_daily_revenue: [
        ("S", FIRST, 2, 102, 1),
        ("S", SECOND, 1, 3, 1),
    ],
    sales_streams.stream_bestsellers: [
        ("S", 1, 13, 5, "Three", ["X"]),
        ("S", 2, 12, 3, None, None),
        ("S", 3, 11, 2, "Two", ["X", "Y"]),
        ("S", 4, 10, 1, "One", ["X", "Y"]),
    ],
    outliers.outlier_context_rows: [
        (1, "A", 7, None, 31.0, ["A", "B"], [31.0, 5.0], 36.0),
        (1, "total", 7, None, 36.0, ["A", "B"], [31.0, 5.0], 36.0),
    ],
    outliers.total_outlier_drivers: [(1, 7, 36.0, "Spike", "A", 19.5)],
    series_streams.stream_zscore_alerts: [
        (1, "A", 7, 31.0, 7, 20.0),
        (1, "total", 7, 36.0, 7, 20.0),
    ],
    # For user 1 the spike has z = 17.5 / 7.13; among the five values of user 2, z is at most 1.79.
    outliers.event_value_outliers: [
        (7, 1, 31.0, True, True),
        (12, 2, 9.0, True, False),
    ],
}


def write_orders(folder, orders):
    return write_table(folder, "shop_orders", [(n, "S", *rest) for n, *rest in orders])


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")
    users = [
        (n, "S", user_id, name, None, phone, None, arrived_at)
        for n, user_id, name, phone, arrived_at in USERS
    ]
    write_table(folder, "shop_users", users)
    books = [(n, "S", *book, None, None, None, EARLY) for n, *book in BOOKS]
    write_table(folder, "shop_books", books)
    cells = ([("B", "5"), ("A", str(reading))] for reading in READINGS)
    mine_rows = [
        (n, 1, None, row, EARLY.replace(hour=n)) for n, row in enumerate(cells)
    ]
    write_table(folder, "mine_rows", mine_rows)
    events = [(1, value) for value in READINGS] + [
        (2, x) for x in (1, 1, 1, 2, 9, math.nan)
    ]
    write_table(folder, "events", [(n, *event) for n, event in enumerate(events)])
    return write_orders(folder, ORDERS)


@pytest.mark.parametrize("job", EXAMPLES, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, tables, job):
    assert_rows(job(spark, tables), EXAMPLES[job])


def test_unchanged_book_ranks_first_when_bestseller_units_decrease(
    spark, tables, tmp_path
):
    def run_bestseller_batch(batch_name, orders):
        write_orders(tmp_path / "landing" / batch_name, orders)
        output_dir = f"{tmp_path}/out"
        landing_dir = f"{tmp_path}/landing"
        bestseller_df = sales_streams.stream_bestsellers(
            spark, tables, output_dir, landing_dir, count=1
        )
        return bestseller_df.select("book_id", "units").collect()

    assert run_bestseller_batch("first", ORDERS[1:3]) == [(10, 9)]
    assert run_bestseller_batch("second", ORDERS[:1]) == [(11, 2)]


def test_threshold_sweep(spark, tables):
    # In A (quartiles 10 and 12) and in the total, the spike is 9.5 IQRs above Q3. The absolute
    # z-scores of 12, 11, 10 and 31 are 0.21, 0.35, 0.49 and 2.45. No series fills a window of 14.
    zscore_outlier_counts = [8, 8, 8, 5, 4, *[1] * 20, *[0] * 76]
    expected = [
        *((1, "iqr", step, step / 10, 2 * (step < 95)) for step in range(1, 101)),
        *(
            (1, "zscore", step, step / 10, 2 * count)
            for step, count in enumerate(zscore_outlier_counts)
        ),
        *((1, "moving_average", step, step / 100, 0) for step in range(1, 101)),
    ]
    assert_rows(outliers.threshold_sweep(spark, tables), expected)


def test_book_demand_spikes(spark, tmp_path):
    # Five days with one unit and one with 3 + 4: the mean is 2 and the variance 6.
    units_sold = [*((day, 1) for day in range(1, 6)), (9, 3), (9, 4)]
    orders = [
        (n, n, 10, units, "$1", f"2024-03-0{day}", EARLY)
        for n, (day, units) in enumerate(units_sold)
    ]
    spikes_df = outliers.book_demand_spikes(spark, write_orders(tmp_path, orders))
    assert_rows(spikes_df, [("S", 10, date(2024, 3, 9), 7, 5 / math.sqrt(6), "Spike")])
