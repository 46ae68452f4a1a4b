"""High-recall generation of candidate PII spans, and feature extraction for classifying them."""

import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

from shelfcast.llm.pii.formats import extract_digits, passes_luhn

MODEL_KINDS = ("account", "contact", "device", "identity", "secret")

_with_boundaries = r"(?<![0-9A-Za-z])({})(?![0-9A-Za-z])".format
_AT = r"(?:@| ?[\[(]at[\])] ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_KEY_PREFIX = r"AKIA|ASIA|AIza|gh[pos]_|sk[-_]|xox[bp]-"
_DIGIT = re.compile(r"[0-9]")


class CandidateGenerator(NamedTuple):
    """Emits the first capture group of each ``pattern`` match, for texts containing at least one of the ``cues``."""

    kind: str
    cues: tuple[str, ...]
    pattern: re.Pattern


_DIGITS = tuple("0123456789")
GENERATORS = tuple(
    CandidateGenerator(kind, cues, re.compile(pattern, re.ASCII))
    for kind, cues, pattern in (
        ("account", _DIGITS, _with_boundaries(r"\d{8,19}")),
        (
            "account",
            _DIGITS,
            _with_boundaries(r"\d{4}(?:[ .-]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"),
        ),
        (
            "account",
            _DIGITS,
            _with_boundaries(r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?"),
        ),
        (
            "contact",
            _DIGITS,
            _with_boundaries(
                r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])?\d{3}[ .-]\d{4}"
            ),
        ),
        (
            "contact",
            _DIGITS,
            _with_boundaries(
                r"(?:\+\d{1,3}[ .-]\d{1,4}|\(\d{2,5}\)|\d{2,5})(?:[ ./-]\d{2,8}){1,4}|\d{9,11}"
            ),
        ),
        (
            "contact",
            ("@", "at]", "at)", " dot "),
            rf"(?<![^\s(<:\"])([^\s@()<>\[\]:,\"]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{2,63}}+){{1,4}})",
        ),
        ("device", _DIGITS, _with_boundaries(r"\d{1,3}(?:(?:\.|\[\.\])\d{1,3}){3}")),
        (
            "device",
            (":", "-"),
            _with_boundaries(r"[0-9A-Fa-f]{1,4}(?:(?:::?|-)[0-9A-Fa-f]{1,4}){2,7}"),
        ),
        (
            "identity",
            _DIGITS,
            _with_boundaries(r"\d{3}[ -]\d\d[ -]\d{4}|[A-Z]{1,2}\d{6,8}"),
        ),
        (
            "identity",
            _DIGITS,
            _with_boundaries(r"\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4}"),
        ),
        ("secret", ("=", ":"), r"""[=:] ?["']?([^\s"']{5,}[^\s"'.,;])"""),
        ("secret", _DIGITS, r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)([\w+/-]{16,}+={0,2})"),
        (
            "secret",
            ("AKIA", "ASIA", "AIza", "_", "-"),
            rf"\b((?:{_KEY_PREFIX})[\w-]{{16,}}+)",
        ),
    )
)

# Keywords that precede a value, grouped by value type. The last group indicates non-PII values.
CONTEXT_WORDS = {
    "payment": "account amex bank card carte compte credit cuenta debit iban karte konto mastercard tarjeta visa",
    "phone": "call cell fax handy mobile móvil phone portable tel telefon telephone teléfono téléphone whatsapp",
    "mail": "contact correo courriel email kontakt mail write",
    "network": "address client device host ip ipv6 mac",
    "person": "ausweis dni licence pasaporte passeport passport security social ssn taxpayer",
    "birth": "birth birthday born dob geboren nacimiento naissance",
    "secret": "apikey auth bearer contraseña credential key passphrase passwd password passwort pwd secret token",
    "reference": "build checksum commit date id invoice isbn order ref release serial sha sku ticket total tracking "
    "updated version",
}
_GROUP_OF_WORD = {
    word: group_id
    for group_id, words in enumerate(CONTEXT_WORDS.values())
    for word in words.split()
}
_CONTEXT_CHARS = 48
_MAX_CONTEXT_DISTANCE = 4
_LETTERS = re.compile(r"[^\W_]+")
_NUMBERS = re.compile(r"[0-9]+")
_SHAPES = tuple(
    re.compile(pattern).search
    for pattern in (
        rf"^(?:{_KEY_PREFIX})",
        r"^[0-9a-fA-F]+$",
        r"^(?:(?:19|20)\d\d[-./][01]?\d[-./][0-3]?\d|[0-3]?\d[-./][0-3]?\d[-./](?:19|20)\d\d)\b",
        r"^(?:1\d|20)\d\d(?:[ /-](?:1\d|20)\d\d)+$",
        r"^\d{1,3}(?:[ .]\d{3})+$",
        r"@|[\[(]at[\])]| dot ",
        r"^/|\.[a-z]{2,4}$",
    )
)


class Candidate(NamedTuple):
    """A candidate PII span and the index of the generator that produced it."""

    generator: int
    start: int
    end: int

    @property
    def kind(self) -> str:
        return GENERATORS[self.generator].kind


def generate_candidates(text: str) -> Iterator[Candidate]:
    """Yield candidate spans from all generators. Spans may overlap."""
    has_digit = bool(_DIGIT.search(text))
    for generator_id, (_, cues, pattern) in enumerate(GENERATORS):
        if has_digit if cues == _DIGITS else any(cue in text for cue in cues):
            for match in pattern.finditer(text):
                yield Candidate(generator_id, *match.span(1))


def _passes_mod_97(value: str) -> bool:
    """Return whether the value passes the IBAN mod-97 checksum."""
    compact = value.replace(" ", "")
    if not (compact.isascii() and compact.isalnum()):
        return False
    remainder = 0
    for character in compact[4:] + compact[:4]:
        remainder = (
            remainder * (10 if character.isdigit() else 100) + int(character, 36)
        ) % 97
    return remainder == 1


def _character_class(character: str) -> int:
    if not character.strip():
        return 0
    return (
        2
        if character.isdigit()
        else 3 if character.islower() else 4 if character.isupper() else 1
    )


def _format_features(value: str) -> list[float]:
    digits = extract_digits(value)
    digit_groups = _NUMBERS.findall(value) or [""]
    char_classes = list(map(_character_class, value))
    return [
        len(value),
        len(digits),
        *(char_classes.count(char_class) / len(value) for char_class in range(5)),
        sum(prev != curr for prev, curr in pairwise(char_classes)) / len(value),
        len(set(value)) / len(value),
        len(digit_groups),
        len(digit_groups[0]),
        len(digit_groups[-1]),
        int(digits[0]) if digits else -1,
        max(int(group[:4] or 0) for group in digit_groups) <= 255,
        len(digits) >= 12 and passes_luhn(digits),
        _passes_mod_97(value),
        *map(value.count, " .-:/(+_"),
        *(bool(has_shape(value)) for has_shape in _SHAPES),
    ]


def _context_features(before: str, after: str) -> list[float]:
    distances = [_MAX_CONTEXT_DISTANCE] * len(CONTEXT_WORDS)
    for distance, word in enumerate(
        _LETTERS.findall(before.lower())[: -_MAX_CONTEXT_DISTANCE - 1 : -1]
    ):
        if word in _GROUP_OF_WORD:
            distances[_GROUP_OF_WORD[word]] = min(
                distance, distances[_GROUP_OF_WORD[word]]
            )
    return [
        *distances,
        before[-1:] in (".", "-", "/", ":", ",") and before[-2:-1].isdigit(),
        after[:1] in (".", "-", "/", ":", ",") and after[1:2].isalnum(),
        before.endswith("+"),
        before.rstrip().endswith(("$", "€", "£", "#")),
        before.rstrip(" \"'").endswith(("=", ":")),
    ]


def extract_features(text: str, candidate: Candidate) -> list[float]:
    """Build a candidate's feature vector: one-hot generator id, format features and context features."""
    generator_id, start, end = candidate
    return [
        *(i == generator_id for i in range(len(GENERATORS))),
        *_format_features(text[start:end]),
        *_context_features(
            text[max(start - _CONTEXT_CHARS, 0) : start], text[end : end + 2]
        ),
    ]
