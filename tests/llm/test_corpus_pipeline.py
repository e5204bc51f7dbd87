import pytest

import corpus_pipeline
from tallymill.scratch import materialize
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    generate_text,
    sample_dir,
    read_sample_rows,
)


def make_full_documents(spark, rows):
    metadata_cols = (
        "string(NULL) AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    )
    conflicting_cols = (
        "'old' AS keep",
        "'old' AS removed_lines",
        "'old' AS contaminated",
    )
    return materialize(
        documents(spark, rows).selectExpr("*", *metadata_cols, *conflicting_cols)
    )


def test_each_stage_drops_only_expected_documents(spark):
    footer = "please sign up for the weekly letter of the club."
    question = read_sample_rows("benchmark")[0]["text"]
    clean = {n: generate_text(n, 80) for n in range(40)} | {
        None: generate_text(40, 80),
        41: generate_text(41, 20_000),
    }
    # Synthetic spam, duplicates and benchmark contamination.
    spam = {
        n: " ".join(f"{word}$$$" for word in generate_text(n, 50).split())
        for n in range(50, 58)
    }
    injected = {
        60: None,
        61: "",
        62: f"{generate_text(62, 50)}\n{footer}",
        63: f"{generate_text(63, 50)}\n{footer.replace('club', 'clubs')}",
        64: f"{clean[1]}\nYes.",
        65: f"{clean[41]} and a little more.",
        66: f"{generate_text(66, 50)} {question}",
        67: f"{clean[3]}\nYes.",
    }
    docs_df = make_full_documents(
        spark, [*(clean | spam | injected).items(), (2, clean[2])]
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), ids_to_drop in zip(
        filters, [{*spam, 60, 61}, {67}, {65}, {66}], strict=True
    ):
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, sample_dir()))
        assert docs_df.dtypes == input_df.dtypes
        dropped_df = input_df.select("doc_id").subtract(docs_df.select("doc_id"))
        assert {row.doc_id for row in dropped_df.collect()} == ids_to_drop

    expected = clean | {62: injected[62], 63: generate_text(63, 50), 64: "Yes."}
    assert sorted(
        map(tuple, docs_df.select("text", "doc_id", "n_chars").collect())
    ) == sorted((text, doc_id, len(text)) for doc_id, text in expected.items())
    assert_extra_columns_preserved(docs_df)
    assert {row.doc_id for row in pack(spark, docs_df, sample_dir()).collect()} == set(
        expected
    )


def test_near_duplicates_are_dropped_after_line_dedup_removes_shared_lines(
    spark, tmp_path
):
    lines = [generate_text(n, 60) for n in range(100)]
    rows = [
        (1, lines),
        (2, [*lines, "One more remark."]),
        (3, ["A new title", *lines[1:]]),
    ]
    rows += [(4, [lines[0], generate_text(200, 600)])]
    docs_df = make_full_documents(
        spark, [(doc_id, "\n".join(text)) for doc_id, text in rows]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    edited_df = materialize(
        corpus_pipeline.remove_repeated_lines(spark, docs_df, str(tmp_path))
    )
    assert edited_df.count() == 4
    deduped_df = corpus_pipeline.remove_near_duplicates(spark, edited_df, str(tmp_path))
    assert sorted(deduped_df.collect()) == sorted(
        edited_df.filter("doc_id IN (1, 4)").collect()
    )


def test_line_dedup_drops_only_documents_left_blank(spark):
    footer = "a footer that all pages share"
    groceries = "eggs\nflour\nmilk"
    rows = [
        (1, footer),
        (2, f"{groceries}\n{footer}"),
        (3, f" \t\r\n{footer}\n"),
        (4, "milk"),
    ]
    deduped_df = corpus_pipeline.remove_repeated_lines(
        spark, make_full_documents(spark, rows), sample_dir()
    )
    assert {row.doc_id: (row.text, row.n_chars) for row in deduped_df.collect()} == {
        1: (footer, len(footer)),
        2: (groceries, len(groceries)),
    }


@pytest.mark.parametrize(
    "name, rows_left", [("line_dedup", 2), ("near_dedup", 1), ("packing", 2)]
)
def test_downstream_stages_treat_null_text_as_empty(spark, name, rows_left):
    docs_df = make_full_documents(spark, [(1, None), (2, "")])
    assert (
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, sample_dir()).count()
        == rows_left
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_full_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = spark.createDataFrame([], "item_id bigint, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
