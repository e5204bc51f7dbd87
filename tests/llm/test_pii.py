"""All addresses and numbers in these tests are synthetic."""

import hashlib
import math
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import regex
from pyspark.sql import functions as F

from tallymill.llm import jobs
from tallymill.llm.pii import DisclosureConfig, find_entity_spans, redact_pii
from tallymill.scratch import get_shared_folder
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    generate_text,
    sample_dir,
    read_sample_rows,
)


def digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_luhn_valid(number):
    return (
        sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(number[::-1])) % 10
        == 0
    )


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda s: 14 <= len(digits(s)) <= 19 and is_luhn_valid(digits(s)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
}


def entities(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in KINDS.items()
        for match in regex.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def brute_force_spans(texts):
    """Yield the entity and quasi-identifier spans of each text using in-memory counts."""
    words = {text: list(regex.finditer(r"[\p{L}\p{M}]+", text)) for text in texts}
    terms = {text: {word[0].lower() for word in words[text]} for text in words}
    pii_values = {
        text: {text[a:b].lower() for _, a, b in entities(text)} for text in words
    }
    doc_freq = Counter(
        item for text in texts for item in [*terms[text], *pii_values[text]]
    )
    pair_freq = Counter(
        (e, t) for text in texts for e in pii_values[text] for t in terms[text]
    )

    def has_high_pmi(e, t):
        pmi = math.log(len(texts) * pair_freq[e, t] / doc_freq[e] / doc_freq[t])
        return 0 < pmi >= 0.9 * math.log(len(texts) / doc_freq[e])

    distinct_pair_freq = Counter(
        (e, t) for text in words for e in pii_values[text] for t in terms[text]
    )
    global_identifiers = {
        t
        for (e, t), support in distinct_pair_freq.items()
        if support >= max(2, 0.9 * (support + doc_freq[t] - pair_freq[e, t]))
        and has_high_pmi(e, t)
    }
    for text in texts:
        spans = entities(text)
        spans += [
            ("term", *word.span())
            for word in words[text]
            if (term := word[0].lower()) in global_identifiers
            or any(has_high_pmi(e, term) for e in pii_values[text])
            if not any(a <= word.start() and word.end() <= b for _, a, b in spans)
        ]
        yield sorted(spans, key=lambda span: span[1])


def format_spans(spans):
    return ",".join(":".join(map(str, span)) for span in spans)


def test_entity_spans_match_reference_regexes(spark):
    rng = random.Random(5)
    fragments = "a b.c @ x-y.org . 1 25 256 007 10.0.0.1 4111111111111111 + +1 (555) 555-0100 - é 😀 _"
    texts = [
        "".join(rng.choices([*fragments.split(), " ", " "], k=14)) for _ in range(3000)
    ]
    texts += ["a@b.c_d@e.f", "+4111 1111 1111 1111", "1.2.3.4.5.6.7.8", "x@y.z " * 700]
    results = (
        documents(spark, enumerate(texts))
        .select(find_entity_spans(F.col("text")))
        .collect()
    )
    assert [[span[:3] for span in row[0]] for row in results] == [
        entities(text) for text in texts
    ]
    assert {span.kind for row in results for span in row[0]} == set(KINDS)


def test_job_matches_brute_force_on_sample_data(spark):
    docs = read_sample_rows()
    expected = dict(
        zip((d["doc_id"] for d in docs), brute_force_spans([d["text"] for d in docs]))
    )
    rows = jobs.personal_data(spark, sample_dir()).drop("sanitised_text").collect()
    assert len(rows) == len(docs) and any("term" in row.spans for row in rows)
    for row in rows:
        entity_spans = [span for span in expected[row.doc_id] if span[0] != "term"]
        assert row.spans == format_spans(expected[row.doc_id])
        assert (
            row.base_sha256
            == hashlib.sha256(format_spans(entity_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in entity_spans) for kind in KINDS
        ]


def assert_revealing_words_are_masked(spark):
    rows = [(n, f"Ask the harbour office, {generate_text(n, 5)}") for n in range(40)]
    rows += [
        (50, "Ask Zygmunt the harpist: z@example.org"),
        (51, "\ufeffThe Harpist 😀 zygmunt (Z@example.org)\ufeff too"),
        *((n, "Unique wording by q@example.org") for n in (52, 53, 54)),
    ]
    redacted_df = redact_pii(documents(spark, rows), DisclosureConfig(min_texts=2))
    assert {row.doc_id: row.sanitised_text for row in redacted_df.collect()} == {
        **dict(rows[:40]),
        50: "Ask [REMOVED] the har*: [EMAIL]",
        51: "\ufeffThe Har* 😀 [REMOVED] ([EMAIL])\ufeff too",
        **dict.fromkeys((52, 53, 54), "Unique wording by [EMAIL]"),
    }


def test_quasi_identifiers_are_generalised_or_removed(spark):
    assert_revealing_words_are_masked(spark)


def test_quasi_identifiers_are_masked_without_broadcast_joins(spark, as_if_huge):
    assert_revealing_words_are_masked(spark)


def name_of(number):
    return "n" + "".join(chr(ord("a") + int(digit)) for digit in f"{number:04}")


def test_pages_with_shared_entities_match_brute_force(spark):
    rng = random.Random(8)

    def make_page(person_ids):
        lines = (
            f"{name_of(n)} 10.0.0.{n}" if rng.random() < 0.93 else name_of(n)
            for n in person_ids
        )
        return " ".join([*lines, *map(name_of, rng.sample(range(100, 900), 4))])

    texts = [
        make_page(rng.sample(range(60), rng.choice([1, 1, 2, 5]))) for _ in range(400)
    ]
    texts += [
        make_page(range(90)),
        make_page(range(10, 95)),
        *texts[:20],
        *texts[:3] * 9,
    ]
    results = redact_pii(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    assert [[span[:3] for span in row.pii_spans] for row in results] == list(
        brute_force_spans(texts)
    )


def test_global_identifier_is_masked_when_entity_is_absent(spark):
    rows = [(n, generate_text(n, 8)) for n in range(100)] + [(100, "Ask Zygmunt.")]
    rows += [(200 + n, f"Ask Zygmunt {n} at z@example.org") for n in range(10)]
    rows += [(300 + n, f"Ask {n} at home") for n in range(30)]
    redacted = dict(
        redact_pii(documents(spark, rows)).select("doc_id", "sanitised_text").collect()
    )
    assert (redacted[100], redacted[200]) == (
        "Ask [REMOVED].",
        "Ask [REMOVED] 0 at [EMAIL]",
    )
    assert all(redacted[n] == text for n, text in rows if "Zygmunt" not in text)


def test_directory_page_does_not_materialize_entity_term_pairs(spark):
    entries = [f"{name_of(n)} {n}@example.org" for n in range(4000)]
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_files = set(scratch_dir.rglob("*.parquet"))
    redacted_df = redact_pii(
        documents(spark, enumerate(["\n".join(entries), *entries]))
    )
    (span_kinds,) = redacted_df.filter("doc_id = 0").select("pii_spans.kind").first()
    assert span_kinds == ["term", "email"] * 4000
    new_files = set(scratch_dir.rglob("*.parquet")) - existing_files
    assert sum(pq.read_metadata(file).num_rows for file in new_files) < 25 * len(
        entries
    )


def test_handles_edge_case_rows(spark):
    long_prefix = f"{'a' * 200_000} {'1' * 200_000} and "
    rows = [
        (1, None),
        (2, ""),
        (3, f"{long_prefix}b@c{'.d' * 50_000}"),
        (None, "at 10.0.0.1."),
    ]
    rows += [(4, f"{long_prefix}at see")]
    rows += [(5, "see x.10.0.0.1.4111111111111111@example.org, +1 555 555 0100")] * 2
    redacted_df = redact_pii(documents(spark, rows).selectExpr("*", "0 AS pii_spans"))
    results = redacted_df.select("doc_id", "sanitised_text", "pii_spans.kind").collect()
    assert len(results) == len(rows)
    assert {row[0]: row[1:] for row in results} == {
        1: (None, []),
        2: ("", []),
        3: (f"{long_prefix}[EMAIL]", ["email"]),
        4: (f"{long_prefix}at see", []),
        None: ("at [IP].", ["ip"]),
        5: ("see [EMAIL], [PHONE]", ["email", "ip", "card", "phone"]),
    }
    assert_extra_columns_preserved(redacted_df)


def test_empty_input_returns_no_rows(spark):
    assert redact_pii(documents(spark, [])).collect() == []
