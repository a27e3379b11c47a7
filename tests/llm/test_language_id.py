import math
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.language_id import (
    LanguageProfiles,
    identify_languages,
    encode_letters,
    encode_texts,
    train_language_profiles,
)
from tallyhouse.llm.text import Texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.rows import sort_rows, collect_sorted_rows

# Synthetic languages. The first two share an alphabet and differ only in letter order.
LANGUAGES = {
    "ab": ["tra", "mon", "kel", "sui"],
    "ba": ["art", "nom", "lek", "ius"],
    "cy": ["да", "нет", "кто", "мы"],
}


@pytest.fixture(scope="module")
def profiles(spark) -> LanguageProfiles:
    random = Random(1)
    rows = [
        (1, generate_text(random, 40, syllables), language)
        for language, syllables in LANGUAGES.items()
        for _ in range(20)
    ]
    rows += [(2, "unlabelled", None), (3, None, "ab"), (4, "123", "digits")]
    return train_language_profiles(
        with_conflicting_columns(table(spark, rows, "lang string"))
    )


def test_text_vector_is_weighted_sum_of_trigram_hypervectors():
    texts = ["Ab, äb! ab ab 7 ab ab", "", "z"]
    expected = np.zeros((len(texts), 256))
    for vector, text in zip(expected, texts):
        normalized = f" {' '.join(re.findall(r'[a-zä]+', text.lower()))} "
        for trigram, count in Counter(
            zip(normalized, normalized[1:], normalized[2:])
        ).items():
            first, second, third = encode_letters(
                np.array(list(map(ord, trigram))), 256
            )
            vector += (
                math.ceil(math.sqrt(count))
                * np.roll(first, 2)
                * np.roll(second, 1)
                * third
            )
    assert (encode_texts(Texts(pa.array(texts)), 256) == expected).all()


def test_identifies_language_of_unseen_texts(spark, random, profiles):
    languages = random.choices(list(LANGUAGES), k=600)
    texts = [
        generate_text(random, 4, LANGUAGES[language]).title() for language in languages
    ]
    predictions_df = identify_languages(create_documents_df(spark, texts), profiles)
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred") == list(
        enumerate(languages)
    )


def test_only_texts_without_letters_are_undetermined(spark, random, profiles):
    texts = [
        *EDGE_CASE_TEXTS,
        "\N{COMBINING ACUTE ACCENT}",
        generate_text(random, 200_000),
    ]
    rows = [*enumerate(texts), (None, "tra"), (None, "tra")]
    predictions = collect_sorted_rows(
        identify_languages(with_conflicting_columns(table(spark, rows)), profiles)
    )
    for (doc_id, text), (actual_id, language, score) in zip(
        sort_rows(rows), predictions, strict=True
    ):
        assert doc_id == actual_id and 0 <= score <= 1
        assert (
            language in LANGUAGES
            if any(map(str.isalpha, text or ""))
            else (language, score) == ("und", 0)
        )


def test_ties_are_broken_alphabetically_by_language(spark):
    documents_df = table(spark, [(1, "same", "b"), (2, "same", "a")], "lang string")
    assert collect_sorted_rows(
        identify_languages(documents_df, train_language_profiles(documents_df)),
        "lang_pred",
    ) == [("a",), ("a",)]


def test_handles_empty_input(spark, profiles):
    empty_profiles = train_language_profiles(table(spark, [], "lang string"))
    assert collect_sorted_rows(
        identify_languages(create_documents_df(spark, ["tra"]), empty_profiles)
    ) == [(0, "und", 0)]
    assert identify_languages(table(spark, []), profiles).isEmpty()
