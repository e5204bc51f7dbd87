"""Dumps and YAML files must parse to the same rows at any chunk size. All files are synthetic."""

import random
from collections import Counter

import pytest
import yaml

from tallymill.operators import catalog
from tallymill.sources.array_pieces import read_array_pieces
from tallymill.sources.dumps import read_dump_files
from tallymill.sources.files import list_files
from tallymill.sources.shop_files import BOOKS
from tallymill.sources.shop_folders import read_shop_folders
from tallymill.sources.yaml_pieces import parse_yaml_files
from tests.brute_force import catalog as slow
from tests.support import assert_rows, table_rows, write_tree
from tests.test_catalog import expected_violations
from tests.test_shop_folders import read_books


def make_synthetic_dumps():
    rng = random.Random(1)
    edge_cases = [
        "\\\\",
        "\\\\" * 9,
        '\\"',
        "},{",
        "],[",
        ",",
        "}",
        "[",
        ":id=>1",
        "nil",
        "é",
        "𝒜",
    ]

    def make_record():
        title = "".join(rng.choices(edge_cases, k=rng.randrange(12)))
        return f'{{:id=>{rng.randrange(40)}, :title=>"{title}", :more=>[[1,2],{{:a=>[]}}]}}'

    valid = [
        "\ufeff" * (n % 2) + f"[{', '.join(make_record() for _ in range(n))}]"
        for n in range(12)
    ]
    a, b = make_record(), make_record()
    invalid = [
        f"[{a},,{b}]",
        f"[,{a},{b}]",
        f"[{a},{b}, ]",
        f"[{a}],[{b}]",
        f"[{a}][{a},{b}]",
    ]
    invalid += [
        f"[{a},{b}}}",
        f"{{{a},{b}]",
        f"[{a} {b},{a}]",
        f"[{a},[],{b}]",
        f"[{a},{b}] x",
    ]
    deletion_offsets = rng.sample(range(len(valid[4])), 25)
    return (
        valid + invalid + [valid[4][:i] + valid[4][i + 1 :] for i in deletion_offsets]
    )


@pytest.mark.parametrize("piece_bytes", [3, 200])
def test_chunked_dumps_match_whole_file_parsing(
    spark, awkward_dir, tmp_path, piece_bytes
):
    bodies = [body for _, body, _ in table_rows(awkward_dir, "catalog_dumps")]
    bodies = [
        body for body in bodies if len(body) < 500 * piece_bytes
    ] + make_synthetic_dumps()
    folder = write_tree(
        tmp_path, [(f"{n:03}", body.encode()) for n, body in enumerate(bodies)]
    )
    parsed = {
        n: slow.parse(n, body.removeprefix("\ufeff"))
        for n, body in enumerate(bodies, 1)
    }
    dumps = read_dump_files(spark, folder, piece_bytes)
    assert_rows(catalog.records(dumps).drop("fault"), slow.records(parsed))
    validated = catalog.with_violations(dumps)
    assert_rows(
        catalog.violations(validated).drop("file_path"), expected_violations(parsed)
    )
    accepted = {n: dump for n, dump in parsed.items() if not slow.violations(dump)}
    books = [record.book for record in slow.get_earliest_books(accepted).values()]
    assert_rows(catalog.get_accepted_books(validated), books)


def test_large_dump_spans_partitions_and_truncated_dump_is_skipped(spark, tmp_path):
    body = b"[" + b",".join([rb'{:title=>"a \"},{ b\\"}'] * 500) + b"]"
    folder = write_tree(tmp_path, [("long", body), ("open", b'["' + body)])
    chunks_df = read_array_pieces(list_files(spark, folder), folder, piece_bytes=100)
    rows = chunks_df.selectExpr(
        "file_path", "spark_partition_id()", "length(content)"
    ).collect()
    assert len({partition_id for path, partition_id, _ in rows if path == "long"}) > 1
    assert (
        max(size for *_, size in rows) < 150
        and Counter(row[0] for row in rows)["open"] == 1
    )


def make_synthetic_entries(rng, count):
    value_anchors, map_anchors = [], []

    def make_value():
        styles = [
            "plain\n    - and folded",
            "|\n    - :id: 1\n\n    'block",
            '>+\n    folded "\n    lines\n\n',
            "'quoted\n- :id: 2\n- :id: \"3\n- &t0 it''s'",
            '"two\n- \'more\n-\n- lines"',
            "[a,\n  {b: c}]",
            "~",
            "'null'",
            "é\n# - comment",
        ]
        if value_anchors and rng.random() < 0.3:
            return f"*{rng.choice(value_anchors)}"
        value_anchors.append(f"t{len(value_anchors)}")
        return f"&{value_anchors[-1]} {rng.choice(styles)}"

    for entry_id in range(count):
        if map_anchors and rng.random() < 0.15:
            yield f"- *{rng.choice(map_anchors)}\n"
            continue
        keys = rng.sample(["title", ":author", "::genre", "year", "other"], 2)
        lines = [f":id: {entry_id}", *(f"{key}: {make_value()}" for key in keys)]
        if map_anchors:
            lines.append(
                rng.choice(
                    [f"<<: *{map_anchors[-1]}", f"<<: [*{map_anchors[-1]}, *m0]"]
                )
            )
        map_anchors.append(f"m{len(map_anchors)}")
        yield f"- &{map_anchors[-1]}\n" + "".join(f"  {line}\n" for line in lines)


def make_synthetic_book_files():
    rng = random.Random(2)
    plain = "- :id: 1\n  :title: A\n" * 8
    documents = ["".join(make_synthetic_entries(rng, 14)) for _ in range(5)]
    valid = [
        *documents[:2],
        "\ufeff# "
        + "shelf " * 20
        + "\n%TAG !y! tag:yaml.org,2002:\n---\n"
        + documents[2]
        + "- title: !y!null x\n- title: |\n    no line end",
        documents[3].replace("\n", "\r\n") + "...\r\n",
        "".join(f"  {line}" for line in documents[4].splitlines(keepends=True)),
        "[\n" + "{id: 1},\n" * 20 + "]",
        "- &key title: a\n  other: &both [{year: 1}, {year: 2}]\n"
        + f"{plain}- *key : b\n  <<: *both\n",
    ]
    invalid = [
        f"- title: *late\n{plain}- title: &late x\n",
        f"- title: &twice x\n{plain}- title: &twice y\n",
        f"{plain}- other: [*nowhere]\n",
        f"- title: &text x\n{plain}- *text\n",
        f"- title: &text x\n{plain}- <<: *text\n",
        *(
            f"{plain}{line}\n{plain}"
            for line in ("...", "---", "- text", "- a: 'open", "a: b")
        ),
    ]
    return [text.encode() for text in valid + invalid] + [
        f"{plain}- a: é\n".encode("latin-1")
    ]


@pytest.mark.parametrize("piece_bytes", [5, 90, 10**9])
def test_chunked_book_files_match_whole_file_parsing(spark, tmp_path, piece_bytes):
    files = dict(enumerate(make_synthetic_book_files()))
    expected = {}
    for index, content in files.items():
        try:
            expected[f"DATA{index}"] = list(read_books(content))
        except (ValueError, yaml.YAMLError):
            expected[f"DATA{index}"] = None
    assert [books is None for books in expected.values()] == [False] * 7 + [True] * 11

    folder = write_tree(
        tmp_path, [(f"DATA{n}/{BOOKS}", content) for n, content in files.items()]
    )
    result = read_shop_folders(spark, folder, only=BOOKS, piece_bytes=piece_bytes)
    counts = [(shop, books and len(books)) for shop, books in expected.items()]
    assert_rows(result.files.select("dataset", "record_count"), counts)
    rows = [
        (shop, n, *row)
        for shop, books in expected.items()
        for n, row in enumerate(books or [])
    ]
    assert_rows(result.rows[BOOKS], rows)


def test_book_file_is_split_across_tasks_despite_anchor_skew(
    spark, tmp_path, tiny_tasks
):
    folder = write_tree(
        tmp_path, [(BOOKS, b"- a: &same text\n" + b"- a: *same\n" * 999)]
    )
    rows = parse_yaml_files(
        list_files(spark, folder), folder, ["a"], piece_bytes=110
    ).collect()
    assert [row.texts for row in rows if row.record_no is not None] == [["text"]] * 1000
    assert max(row.record_count or 0 for row in rows) <= 10
