import re
from collections import Counter

import pytest

from bookhouse.llm import queries
from bookhouse.llm.language_id import LanguageProfiles
from tests.llm.corpora import (
    SYLLABLES,
    make_document,
    make_dataframe,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import assert_same_rows, get_sample_snapshot_path

PROFILE_SIZE = 60


def build_profile(texts) -> dict[str, int]:
    combined_text = " ".join(filter(None, texts)).lower()
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", combined_text)]
    ngram_counts = Counter(
        w[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del ngram_counts[" "]
    ranked = sorted(
        ngram_counts, key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram)
    )
    return {ngram: rank for rank, ngram in enumerate(ranked[:PROFILE_SIZE])}


def nearest_language(text, profiles) -> tuple[str, float]:
    text_profile = build_profile([text])
    if not text_profile:
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                min(PROFILE_SIZE, abs(lang_profile.get(ngram, 9 * PROFILE_SIZE) - rank))
                for ngram, rank in text_profile.items()
            ),
            lang,
        )
        for lang, lang_profile in profiles.items()
    )
    return lang, 1 - distance / (len(text_profile) * PROFILE_SIZE)


def test_predictions_match_brute_force_on_edge_case_and_long_texts(spark):
    rows = [
        make_document(n, generate_prose(80, n, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 5)
    ]
    # The dominant language comes second, so reading only a prefix would misclassify this text.
    rows += [
        make_document(
            99,
            f"{generate_prose(2000, 1, 'aa')} {generate_prose(60_000, 2, 'bb')}",
            None,
        )
    ]
    rows += make_edge_case_documents(200)
    profiles = {
        lang: build_profile(row[1] for row in rows if row[2] == lang)
        for lang in SYLLABLES
    }
    docs = make_dataframe(spark, rows)
    actual = LanguageProfiles.learn(docs, PROFILE_SIZE).identify(docs).collect()
    assert_same_rows(
        actual, [(row[0], *nearest_language(row[1], profiles)) for row in rows]
    )
    assert [row.lang_pred for row in actual if row.doc_id == 99] == ["bb"]


def test_ties_are_broken_alphabetically_by_language(spark):
    docs = make_dataframe(
        spark,
        [make_document(1, "same words", "zz"), make_document(2, "same words", "mm")],
    )
    assert_same_rows(
        LanguageProfiles.learn(docs).identify(docs), [(1, "mm", 1.0), (2, "mm", 1.0)]
    )


def test_language_is_undetermined_without_training_data(spark):
    profiles = LanguageProfiles.learn(make_dataframe(spark, []))
    assert profiles.identify(make_dataframe(spark, [])).isEmpty()
    assert profiles.identify(
        make_dataframe(spark, [make_document(1, "words")])
    ).collect() == [(1, "und", 0)]


def test_identifies_language_of_held_out_sample_documents(spark):
    sf_dir = get_sample_snapshot_path("sf0.01")
    docs = queries.read_table(spark, sf_dir, "documents")
    predictions_pdf = (
        queries.document_languages(spark, sf_dir).join(docs, "doc_id").toPandas()
    )
    assert predictions_pdf.held_out.mean() == pytest.approx(0.25, abs=0.05)
    assert (predictions_pdf.lang_pred == predictions_pdf.lang)[
        predictions_pdf.held_out
    ].mean() > 0.97
