"""Small test corpora. All texts are synthetic, generated from syllables."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bookhouse.storage.frames import create_small_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"

SYLLABLES = {
    "aa": "the an ing er ou wh st ly".split(),
    "bb": "sch ein ung ü keit ge zu ß".split(),
    "cc": "на ко ро сть ми да ли по".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score predicted lang_pred verdict quality count row text_hash n_rows fingerprint first group "
    "node id kind value start end cuts spans size block slot share piece length ids offset word "
    "place part rank position probing tile home copies digest kept"
).split()

EDGE_CASE_TEXTS = [None, "", " \t\n", "?!", "One", "Two WORDS", "É x\x0by\x1cz 😀 é İ"]


def generate_prose(n_words: int, seed: object, lang: str = "aa") -> str:
    rng = random.Random(str(seed))
    syllables = SYLLABLES[lang]

    def generate_sentence(length: int) -> str:
        words = (
            "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)
        )
        return " ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"])

    return "".join(
        generate_sentence(min(12, n_words - offset)) for offset in range(0, n_words, 12)
    ).strip()


def make_document(doc_id, text, lang="aa", source="web") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_documents(first_id: int) -> list[tuple]:
    """Return edge-case texts, nulls in every column, a duplicate row, and one id with two texts."""
    duplicate_row = make_document(first_id - 1, generate_prose(40, "repeated"))
    return [
        *(make_document(first_id + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
        duplicate_row,
        duplicate_row,
        make_document(first_id - 1, generate_prose(45, "same id")),
        make_document(None, generate_prose(50, "no id")),
        make_document(first_id - 2, generate_prose(55, "no source"), None, None),
        make_document(None, None, None, None),
    ]


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a three-partition DataFrame from ``rows``, with extra columns to expose name conflicts."""
    df = create_small_dataframe(spark, rows, schema).coalesce(3)
    extra_columns = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select("*", *extra_columns)
