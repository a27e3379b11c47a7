"""Dense features for the toxicity classifier, and the lexicon used to compute some of them."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyhouse.llm.ragged import Ragged
from tallyhouse.llm.text import CAPITAL, LETTER, PUNCTUATION, Texts, character_flags

# Common insults in English, German, French and Spanish. The rest of the lexicon is learned from labelled texts.
INSULTS = """
    asshole bastard bitch coward creep cretin disgusting dumb dumbass fool idiot idiots imbecile jerk liar loser
    losers moron morons pathetic scum scumbag stupid useless worthless
    abschaum arschloch depp dummkopf mistkerl trottel versager vollidiot
    abruti connard crétin débile imbécile minable ordure salaud
    asqueroso cabrón estúpido gilipollas idiota imbécil inútil pendejo
"""
# Second-person pronouns and possessives in the same languages.
SECOND_PERSON = """
    you your yours yourself yourselves
    du dich dir dein deine deinen deiner euch euer
    tu toi ton tes vous votre vos
    tú tus usted ustedes vosotros contigo
"""
# Characters substituted for letters in obfuscated words.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

# Byte lengths of the term prefixes used as stems, which match inflected forms not seen in training.
STEM_BYTES = (4, 5, 7)
# Minimum strength for each of the three lexicon tiers.
TIER_THRESHOLDS = (0.2, 0.4, 0.65)
PROXIMITY_WINDOW_WORDS = 3

# Trees break ties between equally good splits by feature order, so the most reliable features come first.
FEATURE_NAMES = [
    "lexicon_density",
    *(f"tier_{tier}_density" for tier in reversed(range(len(TIER_THRESHOLDS)))),
    "lexicon_hits",
    "insult_density",
    "second_person_rate",
    "addressed_hit_rate",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "lookalike_rate",
    "masking_rate",
    "stretching_rate",
]

_LEETSPEAK_BYTE_TABLE = np.frombuffer(
    bytes.maketrans(
        *("".join(chars).encode() for chars in zip(*LEETSPEAK_MAP.items()))
    ),
    np.uint8,
)


@dataclass(frozen=True)
class Lexicon:
    """Terms and stems with their strength, from 0 (uninformative) to 1 (certain indicator of toxicity)."""

    keys: pd.Index
    # One row per entry, plus a final zero row for unknown keys. Column ``f`` excludes fold ``f``; the last uses all.
    strengths: np.ndarray

    def strength(self, hashes: Ragged, folds: np.ndarray | None) -> np.ndarray:
        """Look up each hash's strength. With ``folds``, use out-of-fold values to avoid target leakage in training."""
        indices = self.keys.get_indexer(hashes.values.view(np.int64))
        return self.strengths[indices, -1 if folds is None else folds[hashes.owners]]


def extract_lexicon_keys(texts: Texts) -> list[Ragged]:
    """Return the term hashes, then the hashes for each stem length, after lowercasing and deobfuscation."""
    return _hash_terms_and_stems(_deobfuscate(texts)[0])


def extract_toxicity_features(
    texts: Texts, lexicon: Lexicon, folds: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return one array per feature, in ``FEATURE_NAMES`` order."""
    normalized, leetspeak_counts = _deobfuscate(texts)
    terms, *stems = _hash_terms_and_stems(normalized)
    n_terms = np.maximum(terms.sizes, 1)

    is_insult = _build_word_index(INSULTS).get_indexer(terms.values) >= 0
    strength = np.maximum.reduce(
        [is_insult, *(lexicon.strength(hashes, folds) for hashes in (terms, *stems))]
    )
    is_hit = strength >= TIER_THRESHOLDS[1]

    is_second_person = _build_word_index(SECOND_PERSON).get_indexer(terms.values) >= 0
    near_second_person = np.zeros(len(is_hit), bool)
    for distance in range(1, PROXIMITY_WINDOW_WORDS + 1):
        same_text = terms.owners[distance:] == terms.owners[:-distance]
        near_second_person[distance:] |= is_second_person[:-distance] & same_text
        near_second_person[:-distance] |= is_second_person[distance:] & same_text

    characters = texts.characters()
    code_points = characters.values
    flags = character_flags()[characters.values]
    is_letter = flags & LETTER > 0
    is_masked = (
        (code_points == ord("*")) & np.roll(is_letter, -1) & ~np.roll(flags == 0, 1)
    )
    is_elongated = (
        is_letter
        & (code_points == np.roll(code_points, 1))
        & (code_points == np.roll(code_points, 2))
    )
    return [
        terms.total(strength**3) / n_terms,
        *(
            terms.total(strength >= threshold) / n_terms
            for threshold in reversed(TIER_THRESHOLDS)
        ),
        terms.total(is_hit).astype(np.float64),
        *(
            terms.total(mask) / n_terms
            for mask in (is_insult, is_second_person, is_hit & near_second_person)
        ),
        characters.total(flags & CAPITAL > 0)
        / np.maximum(characters.total(is_letter), 1),
        characters.total(flags & PUNCTUATION > 0) / characters.sizes,
        characters.total(code_points == ord("!")) / n_terms,
        leetspeak_counts / n_terms,
        characters.total(is_masked) / n_terms,
        characters.total(is_elongated) / n_terms,
    ]


def _hash_terms_and_stems(texts: Texts) -> list[Ragged]:
    terms = texts.terms()
    stems = (texts.hashes(terms.cut_to(length)) for length in STEM_BYTES)
    return [
        texts.hashes(terms),
        *(
            stem.with_values(stem.values + np.uint64(n))
            for stem, n in zip(stems, STEM_BYTES)
        ),
    ]


def _deobfuscate(texts: Texts) -> tuple[Texts, np.ndarray]:
    """Lowercase texts and decode leetspeak characters that precede a letter. Also return substitutions per text."""
    lowercased = texts.lower().bytes
    translated = _LEETSPEAK_BYTE_TABLE[lowercased.values]
    next_byte = np.roll(lowercased.values, -1)
    is_leetspeak = (
        (translated != lowercased.values)
        & (next_byte >= ord("a"))
        & (next_byte <= ord("z"))
    )
    normalized = lowercased.with_values(
        np.where(is_leetspeak, translated, lowercased.values)
    )
    return Texts(normalized.to_binary()), lowercased.where(is_leetspeak).sizes


@cache
def _build_word_index(words: str) -> pd.Index:
    return pd.Index(Texts(pa.array([words])).term_hashes().values).unique()
