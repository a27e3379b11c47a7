"""PII candidate extraction and labeling functions for weak supervision.

Regexes generate candidate spans with high recall. Each labeling function checks one signal (format, dictionary or
context) and votes for the candidate, votes against it, or abstains. Individual votes are expected to be noisy.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

FOR, AGAINST, ABSTAIN = 1, -1, 0
FEATURE_COUNT = 2**12

# The first four kinds have a strict format whose valid matches are always reported.
STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "national_id", "iban", "secret", "name", "address")

# Common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = frozenset("""
    alice ana andreas anna antonio barbara carlos carmen charles claire daniel david elizabeth emily emma francisco
    hans isabel james jane javier jean jennifer john jose josé juan julia klaus laura linda louis lucia manuel maria
    marie mary michael michel nathalie patricia paul peter philippe pierre richard robert sabine sarah sophie stefan
    susan thomas ursula william
    """.split())
SURNAMES = frozenset("""
    anderson becker bernard brown davis dubois durand fernandez fischer garcia garcía gonzalez johnson jones lopez
    lópez martin martinez meyer miller moreau müller petit rodriguez sanchez schmidt schneider smith taylor wagner
    weber williams wilson
    """.split())
# Honorifics, street suffixes, and words that indicate a place or organization name.
TITLES = frozenset(
    "dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sr sra".split()
)
STREET_SUFFIXES = frozenset(
    "ave avenue blvd boulevard drive lane rd road st street".split()
)
NON_PERSON_WORDS = frozenset(
    "airport college company foundation inc license ltd public street the university".split()
)

# Context keywords that precede each kind of PII, and keywords that precede non-PII numbers.
CUES = {
    "email": "contact email mail write",
    "ip": "address client from host ip server",
    "card": "amex card credit karte mastercard carte tarjeta visa",
    "phone": "call cell fax mobile phone tel telefon telephone teléfono téléphone",
    "national_id": "insurance security social ssn taxpayer",
    "iban": "account bank compte cuenta iban konto transfer",
    "secret": "apikey bearer key passwd password passwort pwd secret token",
    "name": "author by contact dear name named regards signed sincerely",
    "address": "address at lives living resides ship",
}
TECHNICAL_CUES = frozenset(
    "build checksum commit invoice isbn md5 order release serial sha sha256 sku version".split()
)

_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_LOCAL_PART_CHARS = frozenset(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_STRICT_PATTERNS = {
    # Anchoring at the start of a digit sequence gives the same matches and keeps the search linear.
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_LOOSE_NUMBER_PATTERNS = {
    "phone": re.compile(
        r"[(0-9](?<![\w(+.-].)[0-9]{1,4}\)?[ ./-][0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,3}(?![\w-])"
    ),
    "national_id": re.compile(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "iban": re.compile(
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
    "address": re.compile(r"[0-9](?<![\w.-].)[0-9]{0,4}(?: [A-Z][a-z]+){2,4}\b"),
}
_ASSIGNED_VALUE = re.compile(r"""[=:] ?["']?([\w+/!#$%&*-]{8,})""")
_KEY_FORMAT = re.compile(
    r"(?:AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|sk-[\w-]{20,}|xox[abp]-[\w-]{10,})\b"
)
_CAPITALISED_WORDS = re.compile(r"[A-ZÀ-Þ](?<!\w.)[a-zß-ÿ]+(?= ([A-ZÀ-Þ][a-zß-ÿ]+)\b)")
_NATIONAL_PHONE = re.compile(
    r"(?:\([0-9]{3}\) |[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}|0[0-9](?:[ .][0-9]{2}){4}"
)
_DATE = re.compile(
    r"[0-9]{4}[./-][0-9]{2}[./-][0-9]{2}|[0-9]{2}[./-][0-9]{2}[./-][0-9]{4}|[12][0-9]{3}-[12][0-9]{3}"
)
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class Candidate:
    """A possible PII span. Offsets are in code points; ``strict`` means it matched its kind's strict pattern."""

    kind: str
    start: int
    end: int
    text: str
    strict: bool = False

    @cached_property
    def value(self) -> str:
        return self.text[self.start : self.end]

    @cached_property
    def digits(self) -> str:
        return "".join(_DIGIT.findall(self.value))

    @cached_property
    def words(self) -> list[str]:
        return self.value.lower().split()

    @cached_property
    def words_before(self) -> list[str]:
        return _WORD.findall(self.text[max(self.start - 40, 0) : self.start].lower())[
            -3:
        ]

    @cached_property
    def certain(self) -> bool:
        """Whether this is a strict match that passes format and checksum validation, and so needs no voting."""
        return self.strict and AGAINST not in (well_formed(self), checksum(self))

    @cached_property
    def votes(self) -> list[int]:
        return [labeler(self) for labeler in LABELERS]

    def features(self) -> list[int]:
        """Return the classifier's feature indices: votes, plus hashed shape and context features the labelers lack."""
        shape = "".join(dict.fromkeys(map(_char_shape, self.value)))
        names = [
            self.kind,
            f"{self.kind} {shape}",
            f"{self.kind} of {len(self.value).bit_length()}",
        ]
        names += [f"{self.kind} after {word}" for word in self.words_before[-1:]]
        vote_slots = 2 * len(LABELERS)
        hashed = {
            vote_slots + zlib.crc32(name.encode()) % (FEATURE_COUNT - vote_slots)
            for name in names
        }
        return [
            2 * index + (vote == FOR) for index, vote in enumerate(self.votes) if vote
        ] + sorted(hashed)


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield the candidate PII spans in ``text``. Candidates of different kinds may overlap."""
    if "@" in text:
        yield from _find_emails(text)
    if _DIGIT.search(text):
        for kind, pattern in _STRICT_PATTERNS.items():
            matches = (
                match
                for match in pattern.finditer(text)
                if len(match[0]) >= len("0.0.0.0")
            )
            yield from (
                Candidate(kind, *match.span(), text, strict=True) for match in matches
            )
        for kind, pattern in _LOOSE_NUMBER_PATTERNS.items():
            yield from (
                Candidate(kind, *match.span(), text) for match in pattern.finditer(text)
            )
    secret_spans = {match.span() for match in _KEY_FORMAT.finditer(text)}
    if "=" in text or ":" in text:
        secret_spans |= {match.span(1) for match in _ASSIGNED_VALUE.finditer(text)}
    yield from (Candidate("secret", *span, text) for span in sorted(secret_spans))
    yield from (
        Candidate("name", match.start(), match.end(1), text)
        for match in _CAPITALISED_WORDS.finditer(text)
    )


def _find_emails(text: str) -> Iterator[Candidate]:
    """Yield leftmost email matches. Scanning outward from each @ keeps the search linear on long letter sequences."""
    last_end = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = domain.start()
        while start > last_end and text[start - 1] in _EMAIL_LOCAL_PART_CHARS:
            start -= 1
        if start < domain.start():
            last_end = domain.end()
            yield Candidate("email", start, last_end, text, strict=True)


def _char_shape(sign: str) -> str:
    return (
        "0"
        if sign.isdigit()
        else "A" if sign.isupper() else "a" if sign.isalpha() else sign
    )


def _to_vote(condition: object) -> int:
    return FOR if condition else AGAINST


def well_formed(span: Candidate) -> int:
    """Vote on format validity. Digit count alone never gives a positive vote, since an order number could match it."""
    match span.kind:
        case "email":
            return FOR
        case "ip":
            octets = [octet.lstrip("0") for octet in span.value.split(".")]
            return _to_vote(
                all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
            )
        case "card" if not 12 <= len(span.digits) <= 19:
            return AGAINST
        case "phone" if not 9 <= len(span.digits) <= 15:
            return AGAINST
        case "phone" if span.strict or _NATIONAL_PHONE.fullmatch(span.value):
            return FOR
        case "national_id":
            area, group, serial = map(int, span.value.split("-"))
            return _to_vote(0 < area < 900 and area != 666 and group and serial)
        case "secret" if _KEY_FORMAT.fullmatch(span.value):
            return FOR
    return ABSTAIN


def checksum(span: Candidate) -> int:
    """Vote on checksum validity: Luhn for card numbers and mod-97 for IBANs."""
    if span.kind == "card" and len(span.digits) >= 12:
        weighted_digits = (
            int(digit) * (1 + index % 2)
            for index, digit in enumerate(reversed(span.digits))
        )
        return _to_vote(
            sum(number // 10 + number % 10 for number in weighted_digits) % 10 == 0
        )
    if span.kind == "iban":
        iban = span.value.replace(" ", "")
        return _to_vote(
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    return ABSTAIN


def looks_random(span: Candidate) -> int:
    if span.kind != "secret":
        return ABSTAIN
    if span.digits and not span.value.isdigit():
        return _to_vote(len(set(span.value)) >= 6)
    return ABSTAIN if span.value.isupper() else AGAINST


def looks_like_a_date(span: Candidate) -> int:
    return AGAINST if _DATE.match(span.value) else ABSTAIN


def repeats_itself(span: Candidate) -> int:
    tokens = span.words if span.kind in ("name", "address") else span.digits
    return AGAINST if len(tokens) > 1 and len(set(tokens[-8:])) == 1 else ABSTAIN


def listed_first_word(span: Candidate) -> int:
    return (
        _to_vote(span.words[0] in GIVEN_NAMES or span.words[0] in TITLES)
        if span.kind == "name"
        else ABSTAIN
    )


def listed_last_word(span: Candidate) -> int:
    if span.kind == "address":
        return _to_vote(STREET_SUFFIXES.intersection(span.words))
    return FOR if span.kind == "name" and span.words[-1] in SURNAMES else ABSTAIN


def names_no_person(span: Candidate) -> int:
    return (
        AGAINST
        if span.kind == "name" and NON_PERSON_WORDS.intersection(span.words)
        else ABSTAIN
    )


def follows_a_title(span: Candidate) -> int:
    return (
        FOR
        if span.kind == "name" and TITLES.intersection(span.words_before[-1:])
        else ABSTAIN
    )


def follows_a_cue(span: Candidate) -> int:
    return (
        FOR if set(CUES[span.kind].split()).intersection(span.words_before) else ABSTAIN
    )


def follows_a_technical_cue(span: Candidate) -> int:
    return (
        AGAINST
        if span.digits and TECHNICAL_CUES.intersection(span.words_before[-2:])
        else ABSTAIN
    )


LABELERS = (
    well_formed,
    checksum,
    looks_random,
    looks_like_a_date,
    repeats_itself,
    listed_first_word,
    listed_last_word,
    names_no_person,
    follows_a_title,
    follows_a_cue,
    follows_a_technical_cue,
)
