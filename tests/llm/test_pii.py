"""PII detection and redaction tests. All addresses, numbers and credentials are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from bookhouse.llm import queries
from bookhouse.llm.pii import detect_pii, redact
from bookhouse.llm.pii_mentions import extract_mentions
from tests.llm.corpora import (
    make_document,
    make_dataframe,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import assert_same_rows, get_physical_plan, get_sample_snapshot_path


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_digits = [
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(value)))
    ]
    return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

# Prefilter: the naive regexes take quadratic time to fail on long digit runs without these substrings.
REQUIRED_SUBSTRINGS = {"email": "@", "ip": "."}


def find_pii_spans(text: str | None) -> tuple[tuple, ...]:
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        if REQUIRED_SUBSTRINGS.get(kind, "") in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def find_credential_spans(text: str) -> tuple[tuple, ...]:
    """Return the spans of credentials, which are quoted 40-digit hex strings in the sample data."""
    return tuple(
        ("identifier", *match.span(1))
        for match in re.finditer('"([0-9a-f]{40})"', text)
    )


def test_seed_spans_match_brute_force_on_fuzzed_edge_case_and_long_texts(spark):
    rng = random.Random(5)
    fragments = [*"@.+- _(9😀é\n", "a@b.c", "ab", "10.0.0.1", "0256"]
    fragments += ["4111 1111 1111 1111", "+1 555 0100 22"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(300)]
    texts += ["1" * 50_000, "1-" * 50_000, "a@" + "b." * 30_000]
    texts += [f"{generate_prose(40_000, 1)} x@example.org"]
    rows = [make_document(n, text) for n, text in enumerate(texts)]
    rows += [
        *rows[:5],
        make_document(None, "a@b.c"),
        make_document(0, " a@b.c"),
        *make_edge_case_documents(900),
    ]
    result = detect_pii(make_dataframe(spark, rows))
    actual = [
        (doc_id, tuple(span[:3] for span in spans if span.kind in PII_RULES))
        for doc_id, spans in result.collect()
    ]
    assert_same_rows(actual, [(row[0], find_pii_spans(row[1])) for row in rows])
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))


@pytest.mark.usefixtures("either_plan")
def test_bootstraps_new_identifiers_and_contexts_from_trusted_contexts(spark):
    redactions = {
        f"Please ring +44 20 7946 00{n}0": "Please ring [PHONE]" for n in range(8)
    }
    # The "ring" context is learned from the seeds, then "pager" from the values "ring" matched.
    redactions |= {f"Just ring 555-010{n}": "Just ring [IDENTIFIER]" for n in range(4)}
    redactions |= {f"Pager: 555-010{n}": "Pager: [IDENTIFIER]" for n in range(4)}
    redactions["Pager: desk_77x"] = "Pager: [IDENTIFIER]"
    # "the" is a low-precision context: it also precedes seeds, but far more often other tokens.
    redactions |= {f"the user{n}@example.org": "the [EMAIL]" for n in range(6)}
    redactions |= {
        text: text
        for text in ["the 2024-01-01", "the end " * 200, "Order 12345678", None]
    }
    redactions["😀 +4222222222222, 10.0.0.1@example.org."] = "😀 [PHONE], [EMAIL]."
    filler = generate_prose(400, 3, "bb")
    redactions[f"{filler} 10.0.0.2 " * 30] = f"{filler} [IP] " * 30
    docs = make_dataframe(
        spark, [make_document(n, text) for n, text in enumerate(redactions)]
    )
    expected = [(row[0], redactions[row.text], *row[2:]) for row in docs.collect()]
    assert_same_rows(redact(docs), expected)


def test_learns_contexts_from_labelled_values_and_skips_common_values(spark):
    redactions = {f"Passport: X000111{n}": "Passport: [IDENTIFIER]" for n in range(4)}
    redactions |= {f"Reisepass X000111{n}": "Reisepass [IDENTIFIER]" for n in range(6)}
    redactions["Seen: X0001115"] = "Seen: [IDENTIFIER]"
    redactions["Reisepass 100000"] = "Reisepass [IDENTIFIER]"
    redactions |= {text: text for text in ["about 100000 people. " * 30]}
    docs = make_dataframe(
        spark, [make_document(n, text) for n, text in enumerate(redactions)]
    )
    assert_same_rows(
        redact(docs)["doc_id", "text"], list(enumerate(redactions.values()))
    )


def test_redacts_labelled_mention_regardless_of_value_frequency(spark):
    # The password is synthetic test data.
    redactions = {"password 123456 or 123456": "password [IDENTIFIER] or 123456"}
    redactions |= {text: text for text in ["about 123456 people. " * 30]}
    docs = make_dataframe(
        spark, [make_document(n, text) for n, text in enumerate(redactions)]
    )
    assert_same_rows(
        redact(docs)["doc_id", "text"], list(enumerate(redactions.values()))
    )


@pytest.mark.usefixtures("either_plan")
def test_duplicate_texts_do_not_suppress_values_or_patterns(spark):
    # The phone numbers and password are synthetic test data.
    redactions = [
        (f"Please ring +44 20 7946 00{n}0", "Please ring [PHONE]") for n in range(4)
    ]
    redactions += [("Just ring 555-0100", "Just ring [IDENTIFIER]")]
    redactions += [("password 123456", "password [IDENTIFIER]")]
    redactions += [
        ("A ring was seen at 123456", "A ring was seen at [IDENTIFIER]")
    ] * 200
    docs = make_dataframe(
        spark, [make_document(n, text) for n, (text, _) in enumerate(redactions)]
    )
    expected = [(n, text) for n, (_, text) in enumerate(redactions)]
    assert_same_rows(redact(docs)["doc_id", "text"], expected)


def test_empty_input_returns_no_rows(spark):
    assert detect_pii(make_dataframe(spark, [])).isEmpty()


def test_pii_report_matches_brute_force_on_sample_documents(spark):
    snapshot_dir = get_sample_snapshot_path("sf0.01")
    expected = []
    for doc in queries.read_table(spark, snapshot_dir, "documents").collect():
        seed_spans, credential_spans = find_pii_spans(doc.text), find_credential_spans(
            doc.text
        )
        span_strings = [
            ":".join(map(str, span)) for span in seed_spans + credential_spans
        ]
        digest = sha256(",".join(span_strings[: len(seed_spans)]).encode()).hexdigest()
        counts = [sum(span[0] == kind for span in seed_spans) for kind in PII_RULES]
        expected.append(
            (doc.doc_id, *counts, digest, ",".join(span_strings), len(credential_spans))
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.pii_report(spark, snapshot_dir), expected)


def test_extracts_full_candidates_and_scans_long_numeric_tables_in_linear_time(spark):
    uuid = "12345678-ab12-4c3d-9e8f-0123456789ab"
    numeric_table = " ".join("1" * 200_000)
    texts = [f"id {uuid} or", "call (555) 010-0123 2nd floor", f"{numeric_table} 5kg"]
    mentions = extract_mentions(
        make_dataframe(spark, [make_document(n, text) for n, text in enumerate(texts)])
    )
    assert_same_rows(
        mentions["doc_id", "value"],
        [(0, uuid), (1, "(555) 010-0123"), (2, numeric_table)],
    )
