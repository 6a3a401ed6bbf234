"""Detect and redact personal data (PII) by bootstrapping context patterns from seed identifiers.

Fixed rules match seed emails, IP addresses, card numbers and phone numbers. The words around each identifier form
its context patterns, giving a corpus-wide bipartite graph of patterns and distinct identifiers. The graph is scored
iteratively: a pattern by the fraction of its identifiers known to be of one kind, and an identifier by its
highest-confidence pattern. For example, ``call me at _`` is learned from international numbers and then discovers
local ones, which are matched in any context.

Each identifier is counted once regardless of how often it occurs, and only its hash is stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline_outer,
    lit,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_128_digest

from tillhouse.llm.batches import iter_text_chunks
from tillhouse.llm.cluster import broadcast_if_small, prepare_workers
from tillhouse.llm.expressions import text_digest
from tillhouse.llm.identifiers import (
    find_candidate_spans,
    extract_context_patterns,
    find_seed_spans,
)
from tillhouse.operators.frames import null_safe_join
from tillhouse.sources.scratch import materialize

PII_KINDS = ("email", "ip", "card", "phone")

_MENTION_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "identifier": pa.binary(),
        "patterns": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds for trusting a context pattern.

    A pattern's support for a kind is the sum of the scores of its identifiers of that kind. Its confidence is the
    support divided by its total identifier count plus ``doubt``, a smoothing pseudocount of negative examples. The
    pattern is trusted when these reach ``min_support`` and ``min_confidence`` respectively.
    """

    min_support: float = 5
    min_confidence: float = 0.6
    doubt: float = 2
    max_turns: int = 4


@dataclass(frozen=True)
class PersonalDataFindings:
    """Detection results: trusted ``patterns`` with kind and confidence, and ``spans`` for each text containing PII."""

    patterns: DataFrame
    spans: DataFrame


def find_personal_data(
    documents: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> PersonalDataFindings:
    """Learn context patterns from all documents, and locate both seed and pattern-discovered identifiers."""
    prepare_workers(documents.sparkSession)
    mentions = materialize(_extract_mentions(documents), "mentions")
    patterns, discovered = _bootstrap_patterns(mentions, settings)

    mentions = mentions.withColumn("is_seed", col("kind").isNotNull())
    seed_mentions = mentions.where("is_seed").withColumn("score", lit(1.0))
    discovered_mentions = null_safe_join(
        mentions.where(~col("is_seed")).drop("kind"), discovered, ["identifier"]
    )
    kind_order = array_position(lit(list(PII_KINDS)), col("kind"))
    span = struct(
        kind_order.alias("order"),
        struct("kind", "start", "end", "is_seed", "score").alias("span"),
    )
    spans = (
        seed_mentions.unionByName(discovered_mentions)
        .groupBy("digest")
        .agg(sort_array(collect_set(span))["span"].alias("spans"))
    )
    return PersonalDataFindings(patterns, materialize(spans, "personal-spans"))


def personal_spans(documents: DataFrame, findings: PersonalDataFindings) -> DataFrame:
    """Return ``doc_id`` and ``spans`` per row. Each span has ``kind``, ``start``, ``end``, ``is_seed`` and ``score``.

    Offsets are in code points with an exclusive end, and spans are sorted by kind and start. Seeds of different kinds
    may overlap. A null or empty text has no spans. Duplicate rows and rows with a null id are processed normally.
    """
    return _join_spans(documents, findings).select(
        "row.doc_id", coalesce("spans", array()).alias("spans")
    )


def redact(documents: DataFrame, findings: PersonalDataFindings) -> DataFrame:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans are merged and use the first span's placeholder. Null texts and texts with no spans are unchanged.
    """

    @arrow_udf("string")
    def redact_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [
                _redact_text(text.as_py(), text_spans.as_py())
                for text, text_spans in zip(texts, spans)
            ],
            pa.string(),
        )

    redacted_text = redact_texts(
        when(col("spans").isNotNull(), col("row.text")), "spans"
    )
    rows = _join_spans(documents, findings).select(
        col("row").withField("text", coalesce(redacted_text, "row.text"))
    )
    return rows.toDF("row").select("row.*")


def _join_spans(documents: DataFrame, findings: PersonalDataFindings) -> DataFrame:
    keyed = documents.select(struct("*").alias("row"), text_digest().alias("digest"))
    return null_safe_join(
        keyed, broadcast_if_small(findings.spans, size("spans")), ["digest"], "left"
    )


def _extract_mentions(documents: DataFrame) -> DataFrame:
    @arrow_udf(from_arrow_type(pa.list_(_MENTION_TYPE)))
    def find_mentions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            yield pa.array(
                map(_find_mentions_in_text, texts.to_pylist()), pa.list_(_MENTION_TYPE)
            )

    # Prefilter before the UDF: every seed and candidate contains at least one of these characters.
    candidate_documents = documents.where(col("text").rlike("[0-9@:]"))
    mentions = candidate_documents.select(
        text_digest().alias("digest"), find_mentions("text").alias("mentions")
    )
    return mentions.select("digest", inline_outer("mentions")).where(
        col("identifier").isNotNull()
    )


def _find_mentions_in_text(text: str) -> list[tuple]:
    seeds = find_seed_spans(text)
    return [
        (
            *span,
            xxh3_128_digest(text[span.start : span.end].lower().encode()),
            extract_context_patterns(text, span),
        )
        for span in seeds + find_candidate_spans(text, seeds)
    ]


def _bootstrap_patterns(
    mentions: DataFrame, settings: BootstrapSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted patterns, and the ``kind`` and ``score`` of each ``identifier`` they discover."""
    edges = materialize(
        mentions.select(explode("patterns").alias("pattern"), "identifier").distinct(),
        "edges",
    )
    degrees = (
        edges.groupBy("pattern")
        .agg(count("*").alias("degree"))
        .where(col("degree") >= settings.min_support)
    )
    seeds = (
        mentions.where(col("kind").isNotNull())
        .select("identifier", "kind", lit(1.0).alias("score"))
        .distinct()
    )

    def run_iteration(labeled: DataFrame) -> tuple[DataFrame, DataFrame]:
        support = (
            null_safe_join(edges, labeled, ["identifier"])
            .groupBy("pattern", "kind")
            .agg(F.sum("score").alias("support"))
        )
        confidence = col("support") / (col("degree") + settings.doubt)
        trusted_patterns = materialize(
            support.join(degrees, "pattern")
            .where(
                (col("support") >= settings.min_support)
                & (confidence >= settings.min_confidence)
            )
            .select("pattern", "kind", F.round(confidence, 6).alias("confidence")),
            "patterns",
        )
        matched_identifiers = (
            null_safe_join(edges, trusted_patterns, ["pattern"])
            .groupBy("identifier")
            .agg(F.max(struct("confidence", "kind")).alias("best"))
            .join(seeds, "identifier", "left_anti")
            .select("identifier", "best.kind", col("best.confidence").alias("score"))
        )
        return trusted_patterns, materialize(matched_identifiers, "identifiers")

    (patterns, discovered), previous_count = run_iteration(seeds), 0
    for _ in range(settings.max_turns - 1):
        if (current_count := discovered.count()) == previous_count:
            break
        (patterns, discovered), previous_count = (
            run_iteration(seeds.union(discovered)),
            current_count,
        )
    return patterns, discovered


def _redact_text(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None:
        return None
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= position:
            parts += [text[position : span["start"]], f"[{span['kind'].upper()}]"]
        position = max(position, span["end"])
    return "".join(parts) + text[position:]
