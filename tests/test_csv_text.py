import csv
import io
import itertools
import re

from pyspark.sql import functions as F

from tallymill.functions import csv_text


def reference_records(document):
    """Parse records with Python's CSV reader, treating a lone carriage return as ordinary text."""
    lines = io.StringIO(re.sub(r"\r(?!\n)", "R", document), newline="")
    try:
        records = list(filter(None, csv.reader(lines, strict=True)))
    except csv.Error:
        return None
    return [[field.replace("R", "\r") for field in record] for record in records]


def enumerate_short_documents(max_length):
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for n in lengths
        for chars in itertools.product('😀",\r\n', repeat=n)
    ]


def test_parsing_matches_python_csv_for_all_short_documents(spark):
    text = F.col("text")
    records = F.transform(
        csv_text.records(text),
        lambda r: F.transform(csv_text.split_raw_fields(r), csv_text.unquote),
    )
    parsed = F.when(
        csv_text.is_well_formed(text), F.array_prepend(records, csv_text.header(text))
    )
    documents_df = spark.createDataFrame(
        zip(enumerate_short_documents(6)), "text string"
    )
    for document, actual in documents_df.select(text, parsed).collect():
        expected = reference_records(document)
        assert actual == ([[""]] if expected == [] else expected), repr(document)


def test_well_formed_pattern_on_bytes_matches_python_csv():
    pattern = re.compile(csv_text.WELL_FORMED.encode())
    for document in enumerate_short_documents(7):
        assert bool(pattern.fullmatch(document.encode())) == (
            reference_records(document) is not None
        )


def test_long_fields_and_many_quotes_do_not_overflow_stack(spark):
    document = (
        'a,b\n"' + 'x""\n' * 200_000 + '",' + 'y"' * 200_000 + '\n"1",2' * 100_000
    )
    text = F.col("text")
    df = spark.createDataFrame([(document,), (document + ',"',)], "text string")
    record_count = F.when(csv_text.is_well_formed(text), F.size(csv_text.records(text)))
    assert [count for (count,) in df.select(record_count).collect()] == [100_001, None]


def test_strips_single_byte_order_mark(spark):
    bom = "﻿".encode()
    cases = {bom: "", bom * 2 + b"a": "﻿a", bom + b"\xff": None, bom[:2]: None, b"": ""}
    df = spark.createDataFrame(zip(cases), "content binary")
    decoded_rows = df.select(csv_text.decode_utf8(F.col("content"))).collect()
    assert [text for (text,) in decoded_rows] == list(cases.values())
