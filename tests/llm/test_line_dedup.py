import random

import pytest

from tallymill.llm import jobs
from tallymill.llm.line_dedup import dedup_lines
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    generate_text,
    sample_dir,
    read_sample_rows,
)


def within(a, b, max_edits):
    if max_edits == 0 or a == b or abs(len(a) - len(b)) > max_edits:
        return a == b
    pos = next(
        (i for i, pair in enumerate(zip(a, b)) if pair[0] != pair[1]),
        min(len(a), len(b)),
    )
    return any(
        within(a[pos + i :], b[pos + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def brute_force(rows, max_edits=1, min_chars=1, min_near_chars=1):
    seen, results = [], {}
    for doc_id, text in sorted(rows):
        kept_lines, removed_lines = [], []
        for line_number, line in enumerate(text.split("\n")):
            is_eligible = len(line.strip(" \t\r")) >= min_chars
            if is_eligible and any(
                within(
                    line,
                    other,
                    max_edits * (min(len(line), len(other)) >= min_near_chars),
                )
                for other in seen
            ):
                removed_lines.append(line_number)
            else:
                kept_lines.append(line)
            seen += [line] * is_eligible
        results[doc_id] = ("\n".join(kept_lines), removed_lines)
    return results


def collect_results(deduped_df):
    return {row.doc_id: (row.text, row.removed_lines) for row in deduped_df.collect()}


def make_documents_with_typos(lengths, num_docs=40):
    """Generate documents of synthetic lines with up to three random typos per line."""
    rng = random.Random(7)
    base_lines = ["".join(rng.choices("aab é😀", k=length)) for length in lengths]

    def generate_line():
        text = rng.choice(base_lines)
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos] + rng.choice(["", "a", "z"]) + text[pos + rng.randrange(2) :]
            )
        return text

    return [
        (n, "\n".join(generate_line() for _ in range(6)))
        for n in rng.sample(range(999), num_docs)
    ]


@pytest.mark.parametrize(
    "edits, lengths",
    [(0, [0, 9, 30]), (1, [0, 10, 19, 20, 25, 36, 64, 400]), (2, [10, 20, 24])],
)
def test_dedup_matches_brute_force(spark, edits, lengths):
    rows = make_documents_with_typos(lengths)
    docs = documents(spark, rows)
    assert collect_results(dedup_lines(docs, edits)) == brute_force(rows, edits)
    assert collect_results(dedup_lines(docs, edits, 10, 20)) == brute_force(
        rows, edits, 10, 20
    )


def test_removes_short_duplicates_and_keeps_blank_lines(spark):
    rows = [
        (1, "Top.\n\n*\n \nShare, or print."),
        (2, "Top.\n\n*\n \nShare or print.\nTop\nNew."),
    ]
    assert collect_results(dedup_lines(documents(spark, rows))) == {
        1: (rows[0][1], []),
        2: ("\n \nNew.", [0, 2, 4, 5]),
    }


def test_detects_single_edit_at_any_position_and_line_length(spark):
    rng, rows = random.Random(2), []
    for length in [*range(1, 21), 24, 25, 49]:
        for pos in range(length + 1):
            for inserted, num_deleted in (("#", 0), ("#", 1), ("", 1)):
                line = "".join(
                    chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(length)
                )
                rows.append(
                    (
                        len(rows),
                        f"{line}\n{line[:pos]}{inserted}{line[pos + num_deleted :]}",
                    )
                )
    assert collect_results(dedup_lines(documents(spark, rows), 1, 1, 1)) == brute_force(
        rows, 1, 1, 1
    )


def test_finds_matches_among_multibyte_lines_with_common_prefix_and_suffix(spark):
    affix = "漢" * 40
    middles = ["一二三四", "五六七八", "五六七x", "五六七八😀"]
    rows = [(n, f"{affix}{middle}{affix}") for n, middle in enumerate(middles)]
    rows += [(n, f"{' ' * 30}deeply indented\n{' ' * 30}short") for n in (8, 9)]
    results = dedup_lines(documents(spark, rows)).collect()
    removed_lines = {row.doc_id: row.removed_lines for row in results}
    assert removed_lines == {0: [], 1: [], 2: [0], 3: [0], 8: [], 9: [0, 1]}
    results = dedup_lines(
        documents(spark, rows), min_chars=10, min_near_chars=20
    ).collect()
    removed_lines = {row.doc_id: row.removed_lines for row in results}
    assert removed_lines == {0: [], 1: [], 2: [0], 3: [0], 8: [], 9: [0]}


def test_skewed_near_duplicates_without_broadcast_joins(spark, as_if_huge):
    rows = [
        (n, f"All rights reserved.\nYou are reading page {n:02} of it")
        for n in range(90)
    ]
    assert collect_results(dedup_lines(documents(spark, rows))) == brute_force(rows)


def test_job_matches_brute_force_on_sample_data(spark):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_sample_rows(scale="sf0.001")]
    assert collect_results(
        jobs.deduplicated_lines(spark, sample_dir("sf0.001"))
    ) == brute_force(rows)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 30_000)
    line = "a line that is long enough"
    edited_text = f"{long_text[:99_999]}#{long_text[99_999:]}"
    rows = [(None, line), (1, None), (2, ""), (3, long_text), (4, f"{edited_text}\nok")]
    rows += [(5, f"\n{line}\nonly stated here\n")] * 2
    deduped_df = dedup_lines(
        documents(spark, rows).selectExpr("*", "0 AS removed_lines")
    )
    assert collect_results(deduped_df) == {
        None: (line, []),
        1: (None, []),
        2: ("", []),
        3: (long_text, []),
        4: ("ok", [0]),
        5: ("\nonly stated here\n", [1]),
    }
    assert deduped_df.count() == len(rows)
    assert_extra_columns_preserved(deduped_df)


def test_shared_line_is_kept_once_for_duplicate_doc_ids(spark):
    docs = documents(spark, [(1, "the shared line\nx"), (1, "the shared line\ny")])
    assert sorted(row.removed_lines for row in dedup_lines(docs, 0).collect()) == [
        [],
        [0],
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
