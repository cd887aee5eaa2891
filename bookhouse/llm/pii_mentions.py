"""Extract candidate PII mentions and their context words, using only Spark SQL functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    desc,
    forall,
    inline,
    lead,
    left,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from bookhouse.llm.texts import DOCUMENT_KEY, document_key, sanitized_text

IDENTIFIER = "identifier"
WORD = r"\p{L}+"

# A digit group not followed by a letter. A run of groups ends before the first non-numeric token,
# rather than failing and being retried from each group.
_NUMBER = r"[0-9](?:[.-]{0,2}+[0-9])*+(?!-?[\p{L}_@])"

# Regex per mention kind, in reporting order. Lookbehinds and possessive quantifiers do not change
# the matches; they prevent quadratic time and deep recursion on long runs of letters or digits.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # Digit groups, or a single token containing a digit or "@". Context decides whether it is PII.
    IDENTIFIER: (
        r"(?<![\p{L}0-9._@+-])"
        rf"(?:\(?{_NUMBER}(?:[ ()./-]{{1,2}}+{_NUMBER})*+"
        r"|(?=[\p{L}._+-]*+[0-9@])[\p{L}0-9]++(?:[._@+-][\p{L}0-9]++)*+)"
    ),
}

_MIN_IDENTIFIER_LENGTH = 6
_CONTEXT_CHARACTERS = 48


def extract_mentions(docs: DataFrame) -> DataFrame:
    """Return each mention's document key, ``kind``, ``start``, ``end``, ``value`` and ``cues``.

    Matches are leftmost and do not overlap within a kind; those that fail validation are dropped.
    :data:`IDENTIFIER` matches are only candidates, and never overlap another mention.
    ``cues`` holds the two preceding words and the next word, lowercased, or null where missing.
    """
    kind_window = Window.partitionBy(*DOCUMENT_KEY, "kind").orderBy("place")
    end = F.sum(col("gap") + length("value")).over(kind_window)
    cues = array("word_but_last", "last_word", lead("first_word").over(kind_window))
    valid_mentions = (
        _find_matches(docs)
        .distinct()
        .repartition(*DOCUMENT_KEY)
        .select(*DOCUMENT_KEY, "kind", "value", end.alias("end"), cues.alias("cues"))
        .where(_is_valid_match(col("kind"), col("value")))
        .withColumn("start", col("end") - length("value"))
    )

    # A seed overlaps a span if it starts at or before it and extends into it, or starts inside it.
    is_seed = col("kind") != IDENTIFIER
    doc_window = Window.partitionBy(*DOCUMENT_KEY)
    max_end = F.max(when(is_seed, col("end"))).over(doc_window.orderBy("start"))
    next_start = F.min(when(is_seed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps_seed = coalesce(
        (max_end > col("start")) | (next_start < col("end")), lit(False)
    )
    return (
        valid_mentions.withColumn("free", is_seed | ~overlaps_seed)
        .where("free")
        .drop("free")
    )


def _find_matches(docs: DataFrame) -> DataFrame:
    """Return each match with its preceding gap, plus a row for each kind's trailing gap."""
    text, kind = col("text"), col("kind")
    # Every mention contains a digit or "@", so this cheap prefilter skips many texts.
    texts = docs.where(text.rlike("[0-9@]")).select(
        *document_key(), sanitized_text().alias("text")
    )
    matches_by_kind = [
        struct(
            lit(name).alias("kind"),
            regexp_extract_all(text, lit(regex), 0).alias("values"),
        )
        for name, regex in PII_PATTERNS.items()
    ]
    gaps = coalesce(
        *(
            when(kind == name, split(text, regex))
            for name, regex in PII_PATTERNS.items()
        )
    )
    matches = posexplode(arrays_zip("values", gaps.alias("gaps"))).alias(
        "place", "match"
    )
    gap = col("match.gaps")
    context_length = lit(_CONTEXT_CHARACTERS)
    preceding_words = regexp_extract_all(
        lower(right(gap, context_length)), lit(WORD), 0
    )
    return (
        texts.select("*", inline(array(*matches_by_kind)))
        .where(size("values") > 0)
        .select(*DOCUMENT_KEY, "kind", matches)
        .select(
            *DOCUMENT_KEY,
            "kind",
            "place",
            col("match.values").alias("value"),
            length(gap).alias("gap"),
            regexp_substr(lower(left(gap, context_length)), lit(WORD)).alias(
                "first_word"
            ),
            try_element_at(preceding_words, lit(-2)).alias("word_but_last"),
            try_element_at(preceding_words, lit(-1)).alias("last_word"),
        )
    )


def _is_valid_match(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    is_valid_ip = forall(
        split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    return (
        when(kind == "email", value.isNotNull())
        .when(kind == "ip", is_valid_ip)
        .when(
            kind == "card", when(length(digits).between(13, 19), _passes_luhn(digits))
        )
        .when(kind == "phone", length(digits).between(9, 15))
        .otherwise((length(value) >= _MIN_IDENTIFIER_LENGTH) & value.rlike("[0-9@]"))
    )


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    weighted_digits = transform(split(reverse(digits), ""), weight_digit)
    return (
        aggregate(weighted_digits, lit(0), lambda total, digit: total + digit) % 10 == 0
    )
