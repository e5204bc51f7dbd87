import random

import pytest
from pyspark.errors import AnalysisException, PySparkException

from tallymill.operators.constraints import (
    Check,
    IntegerRange,
    PrimaryKey,
    NotNull,
    ForeignKey,
)
from tallymill.operators.joins import BROADCAST_BYTES_CONF
from tallymill.plans.publishing import (
    checked_table_publish,
    publish_table,
    sound_orders_publish,
)
from tallymill.plans.publishing_sql import QUARANTINED_ORDERS, RULE_VIOLATIONS
from tallymill.sources.checked_tables import publish_if_valid, publish_with_quarantine
from tests.conftest import settings
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    table_rows,
    write_table,
)


def list_names(folder):
    return sorted(path.name for path in folder.iterdir())


def test_only_tables_without_violations_are_published(spark, data_dir, tmp_path):
    report = checked_table_publish(spark, data_dir, str(tmp_path))
    assert_matches_sql(report, data_dir, RULE_VIOLATIONS)
    published = sorted({row.table_name for row in report.collect() if row.published})
    assert list_names(tmp_path) == published
    for name in published:
        assert_rows(
            spark.read.parquet(f"{tmp_path}/{name}"), table_rows(data_dir, name)
        )


def test_empty_tables_are_published_even_if_one_target_exists(spark, tmp_path):
    names = ["digit_samples", "shop_books", "shop_orders"]
    input_dir, *_ = [write_table(tmp_path / "in", name, []) for name in names]
    assert_matches_sql(
        checked_table_publish(spark, input_dir), input_dir, RULE_VIOLATIONS
    )
    (existing_target := tmp_path / "out" / "shop_orders").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        checked_table_publish(spark, input_dir, str(existing_target.parent))
    assert (list_names(existing_target.parent), list_names(existing_target)) == (
        names,
        [],
    )


def test_violations_are_counted_per_rule(spark, tmp_path):
    df = spark.sql(f"""FROM VALUES
            ('a', 1, '-5', 5D), ('a', 1, '{"0" * 50}5', -5D), ('a', 1, '-0', NULL),
            ('A', 1, ' 5', 5.5D), ('a ', 1, '5\n', 6D), (NULL, 1, '+5', double('nan')),
            (NULL, 1, '5.0', double('inf')), ('b', NULL, '{"9" * 50}', 0.5D), ('', 2, '', 0D),
            ('NULL', 2, '٥', 0D), ('c', 3, NULL, NULL)
        AS t (`shop.name`, count, text, number)""")
    rules = {
        "key": PrimaryKey(["shop.name", "count"]),
        "rows": NotNull(["text", "number"]),
        "text": IntegerRange("text", -5, 5),
        "number": IntegerRange("number", -5, 5),
        "check": Check("count < 2"),
    }
    audit = publish_if_valid(df, rules, f"{tmp_path}/table")
    assert audit == (
        11,
        {"key": 5, "rows": 2, "text": 7, "number": 5, "check": 3},
        None,
    )
    assert list_names(tmp_path) == []


def test_input_is_evaluated_once_for_all_rules(spark, tmp_path):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    rules = {
        "key": PrimaryKey(["id"]),
        "filled": NotNull(["id"]),
        "range": IntegerRange("id", 0, 999),
    }
    df = spark.range(1000).mapInArrow(count_rows, "id bigint")
    audit = publish_if_valid(df, rules, f"{tmp_path}/table")
    assert (audit, row_counter.value) == ((1000, dict.fromkeys(rules, 0), 1000), 1000)


def test_failed_publish_leaves_no_output_and_can_be_retried(spark, tmp_path):
    rules = {"key": PrimaryKey(["id"])}
    path = f"{tmp_path}/table"
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('stopped')) AS id"
    )
    with pytest.raises(PySparkException, match="stopped"):
        publish_if_valid(failing_df, rules, path)
    with pytest.raises(AnalysisException, match="typo"):
        publish_if_valid(failing_df, {"key": PrimaryKey(["typo"])}, path)
    assert list_names(tmp_path) == []
    assert publish_if_valid(spark.range(100).limit(0), rules, path) == (
        0,
        {"key": 0},
        0,
    )
    with pytest.raises(FileExistsError):
        publish_if_valid(spark.range(100), rules, path)


def test_rules_can_be_passed_as_options(spark, tmp_path):
    source = f"{tmp_path}/source"
    target = f"{tmp_path}/target"
    spark.range(5).selectExpr("id", "id - 2 AS size").write.parquet(source)
    rejected_report = publish_table(
        spark, source, target, ranges="size=-1..1,id=0..4", check="id > 0"
    )
    assert collect_rows(
        rejected_report.select("rule", "violations", "published_rows")
    ) == [
        ("range size=-1..1", 2, None),
        ("range id=0..4", 0, None),
        ("check", 1, None),
    ]
    accepted_report = publish_table(
        spark, source, target, key="id,size", not_null="size"
    )
    assert_rows(
        accepted_report.select("rule", "published_rows"), [("key", 5), ("not_null", 5)]
    )
    for options in ({}, {"ranges": "size=1"}, {"ranges": "size=2..1"}):
        with pytest.raises(ValueError):
            publish_table(spark, source, f"{tmp_path}/other", **options)


def test_every_order_is_published_or_quarantined(spark, data_dir, tmp_path):
    rejected_df = sound_orders_publish(spark, data_dir, str(tmp_path))
    assert_matches_sql(rejected_df, data_dir, QUARANTINED_ORDERS)
    valid_df = spark.read.parquet(f"{tmp_path}/shop_orders/rows")
    quarantine_df = spark.read.parquet(f"{tmp_path}/shop_orders/quarantine")
    assert_rows(
        valid_df.union(quarantine_df.select("row.*")),
        table_rows(data_dir, "shop_orders"),
    )


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_quarantine_matches_python_reference(
    spark, tmp_path, tiny_tasks, broadcast_bytes
):
    rng = random.Random(2)

    def make_skewed_key(cardinality):
        return rng.choice([None, 7, 7, 7, 7, *rng.sample(range(cardinality), 7)])

    rows = [
        (make_skewed_key(150), make_skewed_key(12), rng.randrange(12), rank)
        for rank in range(400)
    ]
    rows += rows[:60]
    valid, rejected, seen_keys = [], [], set()
    for row in sorted(rows, key=lambda row: row[3]):
        key, parent, size, _ = row
        checks = {
            "key": key is None,
            "parent": parent not in (None, *range(7)),
            "size": size > 9,
        }
        violations = [name for name, fails in checks.items() if fails] or ["key"] * (
            key in seen_keys
        )
        if violations:
            rejected.append((*row, violations))
        else:
            valid.append(row)
            seen_keys.add(key)

    df = spark.createDataFrame(
        rows[::-1], "`a.b` int, found int, broken_rules int, rank int"
    )
    parent_df = spark.range(100).selectExpr("nullif(id % 8, 7) AS id")
    rules = {
        "key": PrimaryKey(["a.b"]),
        "size": IntegerRange("broken_rules", 0, 9),
        "parent": ForeignKey(["found"], parent_df, ["id"]),
    }
    with settings(spark, {BROADCAST_BYTES_CONF: broadcast_bytes}):
        audit = publish_with_quarantine(df, rules, f"{tmp_path}/table", ["rank"])
    violation_counts = {
        name: sum(name in row[-1] for row in rejected) for name in rules
    }
    assert audit == (len(rows), violation_counts, len(valid))
    assert_rows(spark.read.parquet(f"{tmp_path}/table/rows"), valid)
    quarantine_df = spark.read.parquet(f"{tmp_path}/table/quarantine")
    assert_rows(quarantine_df.select("row.*", "broken_rules"), rejected)
    failed_audit = publish_if_valid(
        df, {"parent": rules["parent"]}, f"{tmp_path}/whole"
    )
    assert failed_audit == (len(rows), {"parent": violation_counts["parent"]}, None)


def test_batch_exceeding_quarantine_threshold_is_rejected(spark, tmp_path):
    source = f"{tmp_path}/source"
    users = f"{tmp_path}/users"
    out = tmp_path / "out"
    spark.range(10).selectExpr("id AS user_id", "map(id, id) AS extra").write.parquet(
        source
    )
    spark.range(7).write.parquet(users)
    for threshold, published_rows, names in [(0.2, None, []), (0.3, 7, ["table"])]:
        options = {"references": f"user_id={users}(id)", "quarantine": threshold}
        report = publish_table(spark, source, f"{out}/table", **options)
        assert_rows(
            report.select("violations", "published_rows"), [(3, published_rows)]
        )
        assert list_names(out) == names
    empty_audit = publish_with_quarantine(
        spark.range(0), {"key": PrimaryKey(["id"])}, f"{out}/empty", max_rejected=0
    )
    assert empty_audit == (0, {"key": 0}, 0)
