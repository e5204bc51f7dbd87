"""Jobs that process shops' users, orders and books from raw files.

They read the ``shop_files`` table in ``data_dir`` or, if ``folder`` is set, the ``DATA<number>``
folders under it. Records are numbered in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators import documents, sales_pages
from tallymill.operators.joins import HotGroups, broadcast_if_small
from tallymill.operators.sales import DAILY_REVENUE_SCHEMA
from tallymill.plans.sales import publish_sales_report, sales_report
from tallymill.sources.files import write_files
from tallymill.sources.outputs import BucketedOutput, Output
from tallymill.sources.shop_files import (
    BOOKS,
    ORDERS,
    USERS,
    ShopInputs,
    get_folder_status,
    parse_shop_files,
)
from tallymill.sources.shop_folders import read_shop_folders
from tallymill.sources.tables import read_table, require_one_source, spread

# Approximate number of input records per output bucket. Shops in a bucket share a report folder.
_BUCKET_RECORDS = 50_000_000


def _load_inputs(
    spark: SparkSession,
    data_dir: str | None,
    folder: str | None,
    dataset: str | None = None,
    only: str | None = None,
) -> ShopInputs:
    require_one_source(data_dir, folder)
    if folder:
        return read_shop_folders(spark, folder, dataset, only)
    files = read_table(spark, data_dir, "shop_files")
    if dataset is not None:
        files = files.filter(F.col("file_path").startswith(f"data/{dataset}/"))
    return parse_shop_files(spread(files), only)


def _ingest(
    spark: SparkSession,
    data_dir: str | None,
    target: str | None,
    folder: str | None,
    name: str,
) -> DataFrame:
    files, tables = _load_inputs(spark, data_dir, folder, only=name)
    unreadable = files.filter("problem IS NOT NULL").drop("record_count")
    Output(spark, target, "shop_files").write("unreadable_files", unreadable)
    return tables[name]


def read_users_csv(
    spark: SparkSession,
    data_dir: str | None = None,
    target: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Read every shop's ``users.csv``, mapping null tokens to null. Writes ``unreadable_files``."""
    return _ingest(spark, data_dir, target, folder, USERS)


def read_orders_parquet(
    spark: SparkSession,
    data_dir: str | None = None,
    target: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Every shop's ``orders.parquet`` as rows, unchanged. Writes ``unreadable_files``."""
    return _ingest(spark, data_dir, target, folder, ORDERS)


def read_books_yaml(
    spark: SparkSession,
    data_dir: str | None = None,
    target: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Read every shop's ``books.yaml``, preserving raw values. Writes ``unreadable_files``."""
    return _ingest(spark, data_dir, target, folder, BOOKS)


def shop_folder_check(
    spark: SparkSession, data_dir: str | None = None, folder: str | None = None
) -> DataFrame:
    """Report whether each shop folder has all three input files and all of them are readable."""
    return get_folder_status(_load_inputs(spark, data_dir, folder).files).drop(
        "problems"
    )


def sales_report_from_files(
    spark: SparkSession,
    data_dir: str | None = None,
    target: str | None = None,
    folder: str | None = None,
    dataset: str | None = None,
) -> DataFrame:
    """Build the sales report for every complete shop folder, using file order as row ids.

    Writes the ``sales_report`` tables and ``skipped_folders``, each with multiple shops per file. A
    rerun overwrites them; if ``dataset`` is set, only that shop's rows are replaced.
    """
    files, tables = _load_inputs(spark, data_dir, folder, dataset)
    num_buckets = (
        1 + files.selectExpr("nvl(sum(record_count), 0)").first()[0] // _BUCKET_RECORDS
    )
    output = BucketedOutput(spark, target, "sales_report_from_files", num_buckets)
    skipped = output.replace(
        "skipped_folders",
        get_folder_status(files).filter("NOT usable"),
        "dataset",
        dataset,
    )
    skipped = broadcast_if_small(skipped.select("dataset"))

    def prepare_input(records: DataFrame, id_col: str) -> DataFrame:
        usable_records = records.join(skipped, "dataset", "left_anti")
        return usable_records.withColumnRenamed("record_no", id_col)

    return publish_sales_report(
        output,
        prepare_input(tables[ORDERS], "order_id"),
        prepare_input(tables[USERS], "row_id"),
        prepare_input(tables[BOOKS], "row_id"),
        dataset,
        files.select("dataset").join(skipped, "dataset", "left_anti"),
    )


def sales_report_documents(
    spark: SparkSession,
    data_dir: str | None = None,
    target: str | None = None,
    folder: str | None = None,
    dataset: str | None = None,
) -> DataFrame:
    """Render the sales report as one HTML document per shop, with revenue charts.

    Shops come from ``sales_report`` or, if ``folder`` is set, from the shop folders under it.
    Writes the files to ``documents`` and returns their listing, which is stored as ``index``. If
    ``dataset`` is set, only that shop is rendered and other shops' documents are left unchanged.
    """
    require_one_source(data_dir, folder)
    output = Output(spark, target, "sales_report_documents")
    if folder:
        metrics = sales_report_from_files(spark, None, output.folder, folder, dataset)
    else:
        metrics = sales_report(spark, data_dir, output.folder, dataset)
    daily_revenue = spark.read.schema(DAILY_REVENUE_SCHEMA).parquet(
        output.path("daily_revenue")
    )
    daily_revenue = daily_revenue.drop("bucket").fillna({"dataset": ""})
    daily_revenue = (
        daily_revenue
        if dataset is None
        else daily_revenue.filter(F.col("dataset") == dataset)
    )
    pages = sales_pages.build_report_pages(metrics, daily_revenue)
    files = documents.assemble_documents(
        pages, "shop", "dataset", sales_pages.PAGE_ORDER, HotGroups()
    )
    return output.replace(
        "index", write_files(files, output.path("documents")), "dataset", dataset
    )
