"""Normalisation of place and venue names for matching."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    nullif,
    regexp_replace,
    translate,
    trim,
)

# Combining accents and the kana voicing marks. In other scripts, marks are part of the spelling.
_ACCENTS = "[\u0300-\u036f\u3099\u309a]"

# A description starts at a line break, or at a colon, bar or dash followed by at least eight words.
_DESCRIPTION = r"(?s)[\r\n:|–—-](?:(?<=[\r\n])|(?<=:|\s.)(?:\s++\S++){8}).*+"


@cache
def _build_accent_translation() -> tuple[str, str]:
    decomposed = {
        chr(code): unicodedata.normalize("NFD", chr(code)) for code in range(0x3100)
    }
    base_letters = {
        letter: parts[0]
        for letter, parts in decomposed.items()
        if re.fullmatch(f".{_ACCENTS}+", parts)
    }
    return "".join(base_letters), "".join(base_letters.values())


def normalise_text(text: Column) -> Column:
    """Lowercase, strip accents and punctuation, and collapse whitespace; null if left empty."""
    unaccented = translate(lower(text), *_build_accent_translation())
    words = regexp_replace(
        regexp_replace(unaccented, f"{_ACCENTS}|['’]", ""), r"[^\pL\pN\pM]+", " "
    )
    return nullif(trim(words), lit(""))


def strip_description(name: Column) -> Column:
    """Remove a trailing description from a name: extra lines, or a sentence after a separator.

    A short suffix, as in ``Grand Inn - Airport``, is kept because it distinguishes venues.
    """
    return trim(regexp_replace(btrim(name, lit(" \t\r\n")), _DESCRIPTION, ""))
