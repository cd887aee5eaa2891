"""Detect PII by bootstrapping from seeds, using only Spark SQL functions.

Seeds are well-formed emails, IP addresses, card and phone numbers, and values labelled by a keyword
such as "passport". A pattern is a context word and its position relative to a mention, such as
"call" just before it. Patterns and values form a bipartite graph over which confidence propagates:
patterns are scored from their values, and values from their patterns (Agichtein and Gravano,
"Snowball", 2000). Trusted patterns can thus detect identifiers that no rule covers, and those in
turn provide evidence for further patterns.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    format_string,
    length,
    lit,
    lower,
    posexplode,
    product,
    regexp_extract_all,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    zeroifnull,
)

from bookhouse.llm.pii_mentions import PII_PATTERNS, IDENTIFIER, WORD, extract_mentions
from bookhouse.llm.texts import DOCUMENT_KEY, document_key, join_document_results
from bookhouse.operators.lookup import Lookup
from bookhouse.storage.scratch import materialize

_PATTERN_KEY = ["side", "cue"]
_VOTE_COLUMNS = ["value", "trust", "n_mentions"]
_SPAN_KEY = [*DOCUMENT_KEY, "kind", "start", "end"]
_CHUNK_SIZE = 1024

# Keywords that precede an official ID number or a credential.
LABELS = ("ssn", "passport", "iban", "password", "passwd", "secret", "token", "apikey")


@dataclass(frozen=True)
class Bootstrap:
    """Learn trusted patterns and values using configurable thresholds.

    A pattern needs ``min_support`` distinct trusted values, so duplicate texts add no support, and
    a mean trust of ``min_confidence`` over all its values. At least ``min_specificity`` of its
    word's occurrences in the corpus must be next to a mention, which excludes stop words like "the".
    A mention just after one of ``labels`` or next to a trusted pattern is always reported. Its value
    is also trusted elsewhere if labels or a single pattern cover ``min_specificity`` of its
    mentions, so one "call 100000" does not mask that number everywhere. Both ratios are computed
    over deduplicated texts.
    """

    min_support: int = 3
    min_confidence: float = 0.5
    min_specificity: float = 0.05
    max_iterations: int = 4
    labels: Sequence[str] = LABELS

    def discover(self, docs: DataFrame, mentions: DataFrame) -> DataFrame:
        """Return the span and ``confidence`` of each candidate with a trusted context or value."""
        distinct_mentions = materialize(mentions.drop("doc_id").distinct())
        values, patterns = self._learn(docs, distinct_mentions)
        candidates = mentions.where(col("kind") == IDENTIFIER)
        labelled = candidates.where(self._is_labelled()).withColumn(
            "confidence", lit(1.0)
        )
        spans = labelled.unionByName(values.join(candidates))[*_SPAN_KEY, "confidence"]
        if patterns is not None:
            contexts = candidates.select(
                *_SPAN_KEY, posexplode("cues").alias(*_PATTERN_KEY)
            )
            spans = spans.union(
                patterns.join(contexts).groupBy(*_SPAN_KEY).agg(_confidence())
            )
        return spans.groupBy(*_SPAN_KEY).agg(F.max("confidence").alias("confidence"))

    def _is_labelled(self) -> Column:
        return col("cues")[1].isin(*self.labels)

    def _learn(
        self, docs: DataFrame, mentions: DataFrame
    ) -> tuple[Lookup, Lookup | None]:
        """Return the values trusted in any context, and the trusted patterns, if any."""
        edges = materialize(self._edges(docs, mentions))
        is_labelled = self._is_labelled()
        candidates = materialize(
            mentions.where(col("kind") == IDENTIFIER)
            .groupBy("value")
            .agg(
                count("*").alias("n_in_all"), count_if(is_labelled).alias("n_mentions")
            )
        )
        labelled = candidates.where("n_mentions > 0").withColumn("trust", lit(1.0))[
            _VOTE_COLUMNS
        ]
        values = self._trusted_values(labelled, candidates)
        trusted_patterns = None
        for _ in range(self.max_iterations):
            patterns = Lookup.stored(
                self._trusted_patterns(values.join(edges, "left")), _PATTERN_KEY
            )
            if not patterns.n_rows:
                break
            trusted_patterns = patterns
            votes = patterns.join(edges.where("NOT is_seed"))[_VOTE_COLUMNS].union(
                labelled
            )
            previous_count = values.n_rows
            values = self._trusted_values(votes, candidates)
            if values.n_rows == previous_count:
                break
        return values, trusted_patterns

    def _edges(self, docs: DataFrame, mentions: DataFrame) -> DataFrame:
        """Return one row per value and pattern, for sufficiently frequent and specific patterns."""
        is_seed = (col("kind") != IDENTIFIER).alias("is_seed")
        edges = materialize(
            mentions.select("value", is_seed, posexplode("cues").alias(*_PATTERN_KEY))
            .dropna()
            .groupBy(*_PATTERN_KEY, "value")
            .agg(bool_or("is_seed").alias("is_seed"), count("*").alias("n_mentions"))
        )
        frequent_patterns = materialize(
            edges.groupBy(*_PATTERN_KEY)
            .agg(count("*").alias("n_values"), F.sum("n_mentions").alias("n_mentions"))
            .where(col("n_values") >= self.min_support)
        )
        specific_patterns = frequent_patterns.join(
            _cue_counts(docs, frequent_patterns.select("cue")), "cue"
        ).where(col("n_mentions") >= self.min_specificity * col("count"))
        return Lookup.stored(specific_patterns[_PATTERN_KEY], _PATTERN_KEY).keep(edges)

    def _trusted_patterns(self, edges: DataFrame) -> DataFrame:
        trust = when(col("is_seed"), 1.0).otherwise(zeroifnull("confidence"))
        return (
            edges.groupBy(*_PATTERN_KEY)
            .agg(avg(trust).alias("trust"), count_if(trust > 0).alias("support"))
            .where(col("trust") >= self.min_confidence)
            .where(col("support") >= self.min_support)
        )

    def _trusted_values(self, votes: DataFrame, candidates: DataFrame) -> Lookup:
        specific_values = (
            votes.groupBy("value")
            .agg(_confidence(), F.max("n_mentions").alias("n_vouched"))
            .join(candidates["value", "n_in_all"], "value")
            .where(col("n_vouched") >= self.min_specificity * col("n_in_all"))
        )
        return Lookup.stored(specific_values["value", "confidence"], ["value"])


def detect_pii(docs: DataFrame, bootstrap: Bootstrap = Bootstrap()) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``, ``confidence``).

    Offsets are in code points, end exclusive, and spans are sorted by kind and start. Well-formed
    matches are always reported with confidence 1; all others have the kind ``identifier``. Texts
    are scanned in full, and null or empty texts have no spans. Rows with a null or duplicate id get
    the spans of their own text. Other columns are ignored, and empty input returns no rows.
    """
    kind_order = array_position(lit(list(PII_PATTERNS)), col("kind")).alias("kind_no")
    span = struct("kind", "start", "end", "confidence").alias("span")
    sorted_spans = sort_array(collect_list(struct(kind_order, span)))["span"]
    spans_by_doc = (
        _find_pii_spans(docs, bootstrap)
        .groupBy(*DOCUMENT_KEY)
        .agg(sorted_spans.alias("spans"))
    )
    joined = join_document_results(docs["doc_id", "text"], spans_by_doc)
    return joined.select("doc_id", coalesce("spans", array()).alias("spans"))


def redact(docs: DataFrame, bootstrap: Bootstrap = Bootstrap()) -> DataFrame:
    """Replace each span from :func:`detect_pii` with a placeholder for its kind, e.g. ``[EMAIL]``.

    Overlapping spans share the first span's placeholder. All else is unchanged, including nulls.
    """
    span_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "kind")
    preceding_window = span_window.rowsBetween(Window.unboundedPreceding, -1)
    redaction = struct("start", "kind", "end", "covered")
    redactions = (
        _find_pii_spans(docs, bootstrap)
        .withColumn("covered", zeroifnull(F.max("end").over(preceding_window)))
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list(redaction)).alias("cuts"))
    )
    text, spans = col("row.text"), col("cuts")
    masked = when(spans.isNull(), text).otherwise(_mask_spans(text, spans))
    redacted = join_document_results(docs, redactions).select(
        col("row").withField("text", masked).alias("row")
    )
    return redacted.select("row.*")


def _find_pii_spans(docs: DataFrame, bootstrap: Bootstrap) -> DataFrame:
    mentions = materialize(extract_mentions(docs))
    seeds = mentions.where(col("kind") != IDENTIFIER).withColumn("confidence", lit(1.0))
    return seeds[*_SPAN_KEY, "confidence"].unionByName(
        bootstrap.discover(docs, mentions)
    )


def _confidence() -> Column:
    return (1 - product(1 - col("trust"))).alias("confidence")


def _cue_counts(docs: DataFrame, cues: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``cue`` across distinct texts.

    Dividing by the number of copies avoids shuffling the texts to deduplicate them.
    """
    texts = docs.select(*document_key(), "text")
    duplicate_counts = (
        texts.groupBy("text_hash")
        .agg(count("*").alias("n_copies"))
        .where("n_copies > 1")
    )
    word = explode(regexp_extract_all(lower("text"), lit(WORD), 0)).alias("cue")
    words = (
        Lookup.stored(duplicate_counts, ["text_hash"])
        .join(texts, "left")
        .select("n_copies", word)
    )
    return (
        Lookup.measured(cues, ["cue"])
        .keep(words)
        .groupBy("cue", "n_copies")
        .count()
        .groupBy("cue")
        .agg(expr("sum(count DIV coalesce(n_copies, 1)) AS count"))
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Mask ``spans``, chunking the text first because ``substring`` scans from the start."""

    def build_masked_text(chunks: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first, last = (
                floor(offset / _CHUNK_SIZE).cast("int") for offset in (start, end)
            )
            segment = array_join(F.slice(chunks, first + 1, last - first + 1), "")
            return substring(
                segment,
                (start % _CHUNK_SIZE + 1).cast("int"),
                (end - start).cast("int"),
            )

        def mask_span(span: Column) -> Column:
            placeholder = format_string("[%s]", upper(span["kind"]))
            prefix = slice_text(span["covered"], span["start"])
            return when(span["start"] >= span["covered"], concat(prefix, placeholder))

        suffix = slice_text(array_max(spans["end"]), length(text))
        return concat(array_join(transform(spans, mask_span), ""), suffix)

    # Bind the chunks to a lambda argument so they are evaluated once instead of once per span.
    chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_SIZE}}}+"), 0)
    return transform(array(chunks), build_masked_text)[0]
