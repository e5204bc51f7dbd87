import bz2
import csv
import gzip
import io
import lzma
import math
import random
import re

import pandas as pd
import pytest

from tallymill.functions.csv_types import TYPES
from tallymill.functions.text import NULL_TOKENS
from tallymill.plans.csv_import import csv_table_import, csv_typed_import, imported_csv
from tallymill.sources import typed_csv
from tallymill.sources.csv_pieces import read_compressed_csv_pieces
from tallymill.sources.files import list_files
from tallymill.sources.typed_csv import read_csv_table
from tests.support import assert_rows, collect_rows, table_rows, write_tree
from tests.test_plans import get_query_plan

INTEGER_PATTERN = " *[+-]?[0-9]+ *"
NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def infer_typed_column(name, fields, decimal_comma):
    non_null = [field for field in fields if field is not None]

    def normalise_decimal(field):
        return field.replace(",", ".") if decimal_comma else field

    if name == "phone":
        dtype, convert = "string", str
    elif all(
        re.fullmatch(INTEGER_PATTERN, f or "") and -(2**63) <= int(f) < 2**63
        for f in fields
    ):
        dtype, convert = "bigint", int
    elif all(
        re.fullmatch(NUMBER_PATTERN, f) and math.isfinite(float(f))
        for f in map(normalise_decimal, non_null)
    ):
        dtype, convert = "double", lambda field: float(normalise_decimal(field))
    elif all(field.lower() in ("true", "false") for field in non_null):
        dtype, convert = "boolean", lambda field: field.lower() == "true"
    else:
        dtype, convert = "string", str
    return dtype, [None if field is None else convert(field) for field in fields]


def read_source(content, decimal_comma, delimiter=","):
    """Return the name, type and values of each column, or None if the source cannot be parsed."""
    try:
        lines = io.StringIO(content.decode("utf-8-sig"), newline="")
        header, *records = filter(
            None, csv.reader(lines, delimiter=delimiter, strict=True)
        )
    except (ValueError, csv.Error):
        return None
    padded = (record + [""] * len(header) for record in records)
    records = [
        [None if field in NULL_TOKENS else field for field in record]
        for record in padded
    ]
    return [
        (
            name,
            *infer_typed_column(
                name, [record[col_index] for record in records], decimal_comma
            ),
        )
        for col_index, name in enumerate(header)
    ]


def check_import(spark, cells_df, target, sources):
    columns = [
        (s, n, *column)
        for s, cols in sources.items()
        for n, column in enumerate(cols or [])
    ]
    expected = [
        (
            source,
            record_no,
            col_index,
            name,
            dtype,
            *(value if dtype == t else None for t in TYPES),
        )
        for source, col_index, name, dtype, values in columns
        for record_no, value in enumerate(values)
    ]
    assert_rows(cells_df, expected, tolerance=0)
    assert_rows(
        spark.read.parquet(f"{target}/schemas"), [column[:4] for column in columns]
    )
    unreadable_df = spark.read.parquet(f"{target}/unreadable_sources").select("source")
    assert_rows(
        unreadable_df, [(source,) for source, cols in sources.items() if cols is None]
    )


def test_import_of_stored_sources_matches_python_reference(spark, data_dir, tmp_path):
    files, exports = (
        table_rows(data_dir, name) for name in ("shop_files", "sheet_exports")
    )
    sources = {
        path: read_source(data, False) for path, data in files if path.endswith(".csv")
    }
    sources |= {
        f"export/{n}": read_source(body.encode(), True) for n, _, body, _ in exports
    }
    cells_df = csv_typed_import(spark, data_dir, str(tmp_path))
    assert "Python" not in get_query_plan(cells_df)
    check_import(spark, cells_df, tmp_path, sources)


def make_synthetic_files():
    """Build CSV files in which only the last record widens a column's type or is malformed."""
    header = "id,big,part,gap,flag,word,phone,huge,comma,ID,record_no,none\r\n"
    row_template = '{0}, +{0} ,{0},{0},TRUE,"{0}",00{0},1.,{0},"a\nb",2024-03-04,\r\n'
    last_row = '-9223372036854775808,9223372036854775808,.5e1,N/A,fAlse,x,1,1e999,"1,5"'
    long_csv = (header + "".join(map(row_template.format, range(60)))).encode()
    return [
        ("long.csv", b"\xef\xbb\xbf" + long_csv + last_row.encode()),
        ("cut.csv", long_csv + b'1,"open'),
        ("latin.csv", long_csv + b"1,\xe9"),
        ("sub/_header only.csv", b"a,b"),
        ("empty.csv", b"\n"),
        (
            "words.csv",
            "a,b,c,d,e,\n١,0x1,Infinity, true,1d,,surplus\n\n1,1,1,true,1,\n".encode(),
        ),
    ]


@pytest.mark.parametrize(("piece_bytes", "mark"), [(7, "."), (500, ","), (10**9, ".")])
def test_inferred_types_do_not_depend_on_chunk_size(spark, tmp_path, piece_bytes, mark):
    folder = write_tree(tmp_path / "in", make_synthetic_files())
    target = f"{tmp_path}/out"
    cells_df = csv_typed_import(
        spark, None, target, folder, mark, piece_bytes=piece_bytes
    )
    sources = {
        path: read_source(content, mark == ",")
        for path, content in make_synthetic_files()
    }
    check_import(spark, cells_df, target, sources)

    df = imported_csv(spark, target, "long.csv")
    assert df.dtypes == [
        ("record_no", "bigint"),
        ("id", "bigint"),
        ("big", "double"),
        ("part", "double"),
        ("gap", "double"),
        ("flag", "boolean"),
        ("word", "string"),
        ("phone", "string"),
        ("huge", "string"),
        ("comma", "double" if mark == "," else "string"),
        ("ID.1", "string"),
        ("record_no.1", "string"),
        ("none", "double"),
    ]
    assert collect_rows(df) == list(
        zip(range(61), *(values for *_, values in sources["long.csv"]))
    )
    assert "EqualTo(source,long.csv)" in get_query_plan(df)
    with pytest.raises(ValueError, match="no readable source"):
        imported_csv(spark, target, "cut.csv")


def test_reads_files_with_same_header_as_one_table(spark, tmp_path):
    folder = write_tree(
        tmp_path, [("a.csv", b"n,x,zip\n1,2,01"), ("b.csv", b"n,x,zip\n3,.5,2")]
    )
    df = read_csv_table(spark, folder, text_columns=["zip"])
    assert [dtype for _, dtype in df.dtypes[2:]] == ["bigint", "double", "string"]
    assert_rows(df, [("a.csv", 0, 1, 2.0, "01"), ("b.csv", 0, 3, 0.5, "2")])
    for content, message in [
        (b"other\n1", "different headers"),
        (b'"', "c.csv: malformed"),
    ]:
        with pytest.raises(ValueError, match=message):
            read_csv_table(spark, write_tree(tmp_path, [("c.csv", content)]))


COMPRESSORS = {
    "": bytes,
    ".gz": gzip.compress,
    ".bz2": bz2.compress,
    ".xz": lzma.compress,
}


@pytest.mark.parametrize(("delimiter", "piece_bytes"), [(";", 300), ("|", 10**6)])
def test_compressed_files_with_custom_delimiter(
    spark, tmp_path, delimiter, piece_bytes
):
    raw_files = [
        (path, text.replace(b",", delimiter.encode()))
        for path, text in make_synthetic_files()
    ]
    commas_csv = "name, first;price\n" + 'a,"b;1,5\n"c;\n""d";2\n' * 40
    raw_files += [
        ("commas.csv", commas_csv.replace(";", delimiter).encode()),
        ("nothing.csv", b""),
    ]
    files = [
        (path + ext, compress(raw), raw)
        for path, raw in raw_files
        for ext, compress in COMPRESSORS.items()
    ]
    sources = {path: read_source(text, True, delimiter) for path, _, text in files}
    assert sources["commas.csv"][1] == ("price", "double", [1.5, 2.0] * 40)

    # These archives are intentionally corrupt.
    long_csv = raw_files[0][1]
    corrupt_files = [
        (f"short.csv{ext}", compress(long_csv)[:-9])
        for ext, compress in COMPRESSORS.items()
        if ext
    ]
    corrupt_files += [(f"misnamed.csv{ext}", long_csv) for ext in COMPRESSORS if ext]
    folder = write_tree(tmp_path / "in", files + corrupt_files)
    target = f"{tmp_path}/out"
    cells_df = csv_typed_import(
        spark, None, target, folder, ",", "phone", piece_bytes, delimiter
    )
    check_import(
        spark, cells_df, target, sources | {path: None for path, _ in corrupt_files}
    )
    failed_df = spark.read.parquet(f"{target}/unreadable_sources").where(
        "problem LIKE '%unpacked'"
    )
    assert_rows(failed_df.select("source"), [(path,) for path, _ in corrupt_files])


def test_decompressed_chunk_size_is_bounded_even_with_unclosed_quote(spark, tmp_path):
    lines = b"1,2\n" * 5000
    multi_member_gzip = gzip.compress(b"a,b\n" + lines[:1001]) + gzip.compress(
        lines[1001:]
    )
    files = [
        ("members.csv.gz", multi_member_gzip),
        ("open.csv.gz", gzip.compress(b'a,b\n"' + lines)),
    ]
    folder = write_tree(tmp_path, files)
    chunks = (
        read_compressed_csv_pieces(list_files(spark, folder), folder, 500)
        .orderBy("piece")
        .collect()
    )
    assert max(len(chunk.content) for chunk in chunks) < 510
    assert (
        b"".join(c.content[4:] for c in chunks if c.file_path == "members.csv.gz")
        == lines
    )


def test_merging_different_headers_matches_pandas_concat(spark, tmp_path):
    rng = random.Random(3)
    fields = {
        "id": "{}",
        "count": "{}",
        "price": "{}.5",
        "note": '"n,{}"',
        "late": "{}",
    }
    headers = [
        ["id", "count", "note"],
        ["price", "id"],
        ["late", "note", "count", "price", "id"],
    ]
    files = []
    for year, names in enumerate(headers, 2020):
        records = (
            [fields[name].format(rng.randrange(99)) for name in names]
            for _ in range(50)
        )
        files.append(
            (f"{year}.csv", "\n".join(map(",".join, [names, *records])).encode())
        )
    pandas_dfs = {path: pd.read_csv(io.BytesIO(content)) for path, content in files}
    expected = pd.concat(pandas_dfs, names=["file_path", "record_no"]).reset_index()

    df = csv_table_import(spark, write_tree(tmp_path, files), piece_bytes=200)
    actual = df.orderBy("file_path", "record_no").toPandas()
    pd.testing.assert_frame_equal(
        actual.fillna({"note": ""}), expected.fillna({"note": ""})
    )


def test_merge_handles_duplicate_column_names_and_header_only_files(
    spark, tmp_path, monkeypatch
):
    assert read_csv_table(spark, str(tmp_path)).columns == ["file_path", "record_no"]
    files = [
        ("a.csv", b"x,n,x\n1,2,a,surplus"),
        ("b.csv", b"n,x\n3,4"),
        ("c.csv", b"new\n"),
    ]
    folder = write_tree(tmp_path, files)
    df = read_csv_table(spark, folder, merge_headers=True).drop(
        "file_path", "record_no"
    )
    assert df.dtypes == [
        ("x", "bigint"),
        ("n", "bigint"),
        ("x.1", "string"),
        ("new", "double"),
    ]
    assert_rows(df, [(1, 2, "a", None), (4, 3, None, None)])
    monkeypatch.setattr(typed_csv, "MAX_COLUMNS", 3)
    with pytest.raises(ValueError, match="over 3 different columns"):
        read_csv_table(spark, folder, merge_headers=True)
    with pytest.raises(ValueError, match="one ASCII character"):
        read_csv_table(spark, folder, delimiter='"')
