"""Redaction of PII and of the terms from which it could be inferred.

Following Sánchez and Batet (2016), a term t discloses the fraction PMI(e; t) / IC(e) of a protected
entity e. IC(e) = -log p(e) is the entity's information content, PMI is pointwise mutual
information, and the probabilities are relative document frequencies in the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.documents import join_results, let, text_or_empty
from tallymill.llm.spans import find_spans, empty_spans, replace_spans
from tallymill.operators.columns import (
    column_named,
    with_column_no_pushdown,
    with_sql_columns,
    alias_exprs,
)
from tallymill.operators.joins import Lookup, union_all
from tallymill.scratch import materialize

TERM = "term"

_WORD = r"[\p{L}\p{M}]++"
# Number of entities that a task pairs with a text's terms at a time.
_ENTITY_BATCH_SIZE = 64
# Store a text's identifying terms in a small hash table, since a long text may have thousands.
_TERM_BUCKETS_SQL = """transform(sequence(0, int(sqrt(size(revealing)))), bucket -> filter(
    revealing, term -> pmod(hash(term), int(sqrt(size(revealing))) + 1) = bucket))"""


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    reversed_digits = F.split(F.reverse(_extract_digits(value)), "").cast("array<int>")
    weighted = F.transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
    luhn_sum = F.aggregate(
        weighted, F.lit(0), lambda acc, n: acc + n - 9 * (n > 9).cast("int")
    )
    return F.length(_extract_digits(value)).between(14, 19) & (luhn_sum % 10 == 0)


# Entity kind -> (prefilter characters, at least one of which must occur; regex; match validator).
# Possessive quantifiers and lookbehinds keep matching linear on long runs without changing results.
ENTITY_DETECTORS = {
    "email": (
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": ("0123456789", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    "card": ("0123456789", r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (
        "+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
}


@dataclass(frozen=True)
class DisclosureConfig:
    """Thresholds for deciding whether a word identifies an entity.

    An identifying word discloses at least the fraction ``threshold`` of an entity and co-occurs
    with it in at least ``min_texts`` distinct texts. With ``min_texts=1``, a very rare word in the
    same text as an address, such as its owner's name, qualifies; higher values require repeated
    co-occurrence. The word is generalised to its first ``stem_chars`` letters plus ``*``, or
    removed if that stem is also identifying.

    A word is redacted even in texts without the entity if the two co-occur in multiple texts that
    make up at least ``min_confidence`` of all texts containing the word.
    """

    threshold: float = 0.9
    min_texts: int = 1
    stem_chars: int = 3
    min_confidence: float = 0.9

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def stem(self, word: Column) -> Column:
        """Return the word's prefix followed by ``*``, or null if the word is too short."""
        stem = F.concat(F.substring(word, 1, self.stem_chars), F.lit("*"))
        return F.when(F.length(word) > self.stem_chars, stem)

    def terms(self, text: Column) -> Column:
        """Return the distinct lower-cased words of a text and their stems."""

        def with_stems(words: Column) -> Column:
            return F.array_compact(F.array_union(words, F.transform(words, self.stem)))

        words = F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)
        return let(F.array_distinct(words), with_stems)


def _in_order(spans: Column) -> Column:
    kinds = F.lit([*ENTITY_DETECTORS, TERM])
    keyed_spans = F.transform(
        spans,
        lambda span: F.struct(
            span.start, F.array_position(kinds, span.kind), span.alias("span")
        ),
    )
    return F.sort_array(keyed_spans).span


def find_entity_spans(text: Column) -> Column:
    """Return the email, IPv4, card number and phone number spans, sorted by start and kind."""
    span_arrays = []
    for kind, (prefilter_chars, pattern, is_valid) in ENTITY_DETECTORS.items():
        mask = f"[{kind.upper()}]"
        spans = find_spans(
            text, kind, pattern, lambda value: F.when(is_valid(value), mask)
        )
        may_match = F.exists(
            F.lit(list(prefilter_chars)), lambda char: F.contains(text, char)
        )
        span_arrays.append(F.when(may_match, spans).otherwise(empty_spans()))
    return _in_order(F.concat(*span_arrays))


def _digest(text: Column) -> Column:
    return F.struct(
        F.xxhash64(text).alias("high"), F.xxhash64(F.lit(1), text).alias("low")
    )


def _summarise_entities(entity_spans: DataFrame, config: DisclosureConfig) -> DataFrame:
    """Return each text's ``entities`` to pair with terms and its ``rarest`` entity's document count.

    Entities that occur in exactly the same texts are disclosed by the same terms, so they are
    deduplicated. An entity's ``home`` is the text with the most spans among those that mention it;
    the entity is omitted from that text's ``entities``.
    """
    mention_expr = (
        "explode(array_distinct(transform(spans, span -> lower(span.value)))) AS value"
    )
    mentions = entity_spans.selectExpr(
        "digest", "copies", "size(spans) AS crowd", mention_expr
    )
    entity_expr = """struct(bit_xor(digest.high) AS id, sum(copies) AS docs,
        max(struct(crowd, digest, copies)) AS home)"""
    entities = mentions.groupBy("value").agg(
        *alias_exprs(entity=entity_expr, texts="count(*)")
    )
    entities = Lookup.of(entities.filter(f"texts >= {config.min_texts}").drop("texts"))
    non_home_entities = "collect_set(if(entity.home.digest = digest, NULL, entity))"
    texts = entities.join(mentions, ["value"]).groupBy("digest", "copies")
    return texts.agg(
        *alias_exprs(rarest="min(entity.docs)", entities=non_home_entities)
    )


def _find_identifying_terms(
    texts: DataFrame, mentions: Lookup, config: DisclosureConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the identifying terms of each text and the terms to redact across the whole corpus.

    Cross-joining a text's terms and entities would be quadratic on a directory page. For pairs that
    co-occur in only one text, the rarest entity reaches the threshold first, so one check per term
    is enough. Pairs that co-occur in several texts are found outside the entity's ``home`` text and
    then joined back to it.
    """
    corpus_size = f"{texts.count()}d"

    def build_disclosure_predicate(
        joint_docs: str, entity_docs: str = "entity.docs"
    ) -> str:
        pmi = f"ln({corpus_size} * {joint_docs} / {entity_docs} / docs)"
        information_content = f"ln({corpus_size} / {entity_docs})"
        return f"{pmi} > 1e-9 AND {pmi} >= {config.threshold} * {information_content} - 1e-9"

    term = F.explode(config.terms(F.col("text"))).alias("term")
    pii_texts = (
        mentions.join(texts, ["digest"]).drop("entities").dropDuplicates(["digest"])
    )
    context_terms = materialize(pii_texts.select("digest", "copies", "rarest", term))
    candidate_terms = Lookup.of(context_terms.select("term").distinct())
    corpus_terms = texts.select(term)
    if candidate_terms.fits:
        corpus_terms = candidate_terms.join(corpus_terms, ["term"])
    doc_frequencies = Lookup.of(
        corpus_terms.groupBy("term").agg(*alias_exprs(docs="count(*)"))
    )
    context_terms = doc_frequencies.join(context_terms, ["term"])
    single_text_matches = context_terms.filter(
        f"{config.min_texts} <= 1 AND {build_disclosure_predicate('copies', 'rarest')}"
    )

    batch_starts = f"explode(sequence(1, size(entities), {_ENTITY_BATCH_SIZE}))"
    batches = with_sql_columns(
        mentions.rows.filter("size(entities) > 0"), first=batch_starts
    )
    batch_expr = f"slice(entities, first, {_ENTITY_BATCH_SIZE}) AS run"
    batches = Lookup.of(batches.selectExpr("digest", batch_expr))
    # Repartition by term to spread long texts across tasks and count each pair in its partition.
    pairs = with_sql_columns(
        batches.join(context_terms, ["digest"]).repartition("term"),
        entity="explode(run)",
    )
    # Prune terms too common to reach the threshold even if they co-occurred with every mention.
    pairs = pairs.filter(build_disclosure_predicate("least(docs, entity.docs)")).drop(
        "run"
    )
    non_home_counts = pairs.groupBy("entity", "term", "docs")
    non_home_counts = non_home_counts.agg(
        *alias_exprs(away_docs="sum(copies)", away_texts="count(*)")
    )
    home_counts = context_terms.selectExpr("digest", "term", "copies AS home_docs")
    pair_counts = with_sql_columns(
        with_sql_columns(non_home_counts, digest="entity.home.digest").join(
            home_counts, ["digest", "term"], "left"
        ),
        together="away_docs + nvl(home_docs, 0)",
        texts="away_texts + int(home_docs IS NOT NULL)",
    )
    frequent_pairs = pair_counts.filter(f"texts >= {max(2, config.min_texts)}")
    identifying_pairs = Lookup.of(
        frequent_pairs.filter(build_disclosure_predicate("together"))
    )
    pair_keys = Lookup(
        identifying_pairs.rows.select("entity", "term"), identifying_pairs.fits
    )
    match_dfs = (
        single_text_matches,
        identifying_pairs.rows.filter("home_docs > 0"),
        pair_keys.join(pairs, ["entity", "term"]),
    )
    global_terms = identifying_pairs.rows.filter(
        f"texts >= {config.min_confidence} * (texts + docs - together)"
    )
    return (
        union_all(*(df.select("digest", "term") for df in match_dfs)),
        global_terms.filter("docs > together").select("term").distinct(),
    )


def _find_term_spans(config: DisclosureConfig) -> Column:
    """Return spans for words of ``text`` found in ``buckets``, excluding those inside entities."""

    def is_identifying(term: Column) -> Column:
        return F.array_contains(
            F.get("buckets", F.pmod(F.hash(term), F.size("buckets"))), term
        )

    def get_replacement(word: Column) -> Column:
        generalised = F.when(
            ~is_identifying(config.stem(F.lower(word))), config.stem(word)
        )
        return F.when(is_identifying(F.lower(word)), generalised.otherwise("[REMOVED]"))

    def is_masked(word: Column) -> Column:
        return F.exists(
            "spans", lambda span: (span.start <= word.start) & (word.end <= span.end)
        )

    words = find_spans(F.col("text"), TERM, _WORD, get_replacement)
    return F.filter(words, lambda word: ~is_masked(word))


def redact_pii(
    docs: DataFrame,
    config: DisclosureConfig = DisclosureConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Add ``pii_spans`` and ``sanitised_text``, the text with those spans replaced.

    A span has ``kind``, ``start``, ``end`` and ``replacement``. Entities become ``[EMAIL]``,
    ``[IP]``, ``[CARD]`` or ``[PHONE]``. Words that identify an entity according to ``config`` get
    spans of kind ``term``. All counts cover the whole corpus; word counts are partially aggregated
    before the shuffle, and duplicate texts are analysed once.

    Null and empty texts are unchanged and have no spans. Long texts are scanned in full; the cost
    grows with entities times words only when several distinct texts share very many entities.
    Spans of different kinds may overlap, and are then replaced together. Identical texts get
    identical results, and empty input produces empty output.
    """
    texts = docs.select(text_or_empty(text_column).alias("text"))
    texts = texts.withColumn("digest", _digest(F.col("text")))
    entity_spans = with_column_no_pushdown(
        texts, "spans", find_entity_spans(F.col("text"))
    ).filter("size(spans) > 0")
    entity_spans = entity_spans.groupBy("digest").agg(
        *alias_exprs(copies="count(*)", spans="any_value(spans)")
    )
    entity_spans = materialize(entity_spans)

    identifying_terms, global_terms = _find_identifying_terms(
        texts, Lookup.of(_summarise_entities(entity_spans, config)), config
    )
    if not (global_terms := Lookup.of(global_terms)).rows.isEmpty():
        terms = with_column_no_pushdown(texts, "digest", "digest")
        terms = terms.select(
            "digest", F.explode(config.terms(F.col("text"))).alias("term")
        )
        identifying_terms = identifying_terms.unionByName(
            global_terms.join(terms, ["term"])
        )
    terms_by_text = Lookup.of(
        identifying_terms.groupBy("digest").agg(
            *alias_exprs(revealing="collect_set(term)")
        )
    )
    texts_with_terms = terms_by_text.join(texts, ["digest"]).dropDuplicates(["digest"])
    texts_with_terms = texts_with_terms.selectExpr(
        "digest", "text", f"{_TERM_BUCKETS_SQL} AS buckets"
    )
    findings = entity_spans.join(texts_with_terms, "digest", "full").withColumn(
        "spans", F.nvl("spans", empty_spans())
    )
    spans = _in_order(F.concat("spans", _find_term_spans(config)))
    spans = F.transform(spans, lambda span: span.dropFields("value"))

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "pii_spans": F.coalesce(result.spans, F.array()),
            "sanitised_text": replace_spans(column_named(text_column), result.spans),
        }

    findings = findings.select("digest", spans.alias("spans"))
    return join_results(
        docs, _digest(text_or_empty(text_column)), findings, build_output_columns
    )
