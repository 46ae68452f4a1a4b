"""Synthetic training examples with PII and hard negatives, for use when no annotated data is available."""

import random
import string
from collections.abc import Iterator
from typing import NamedTuple

from shelfcast.llm.pii.candidates import CONTEXT_WORDS
from shelfcast.llm.pii.formats import Span
from shelfcast.llm.words import STOP_WORDS

Example = tuple[str, list[Span]]

# Value template placeholders: each expands to one random character, while "~" expands to a random word.
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "&": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}
_FILLERS = sorted(STOP_WORDS)
_PROSE_TEMPLATES = ("{} {}", "{}: {}", "{} is {}", "{} number {}", "{} no. {}", "{}={}")
_ASSIGNMENT_TEMPLATES = (
    "{}={}",
    '{} = "{}"',
    "{}: {}",
    "{}='{}'",
    'my_{} = "{}"',
    '"{}": "{}"',
)


class ValueSpec(NamedTuple):
    """Value templates (``forms``) and the categories of context word (``contexts``) that can precede them.

    In ``contexts``, "" means no context word and "~" means a random word.
    """

    kind: str | None
    forms: tuple[str, ...]
    contexts: tuple[str, ...]
    phrasings: tuple[str, ...] = _PROSE_TEMPLATES


_CARDS = (
    "#" * 16,
    "#" * 16,
    "#### #### #### ####",
    "####-####-####-####",
    "3### ###### #####",
)
_PHONES = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "+1 (###) ###-####",
    "+## ### ### ####",
)
_DATES = ("19##-0#-1#", "200#-1#-2#", "1#.0#.19##", "0#/2#/19##", "#/1#/200#")
_HASHES = ("%" * 18, "%" * 24, "%" * 32, "%" * 40, "%" * 64)
_PASSPORTS = ("^########", "^^#######")
_EMAILS = (
    "~ at ~ dot com",
    "~.~ [at] ~ [dot] org",
    "~(at)~.net",
    "~é~@~.fr",
    "ñ~.##@~.~.com",
)
_MAC_ADDRESSES = (":".join(["%%"] * 6), "-".join(["%%"] * 6))
_NAMES = (
    "~~",
    "~_~",
    "~.html",
    "https://~.org/~/####/~",
    "~-~-~-20##",
    "~_~_v#",
    "^" * 20,
)
_ANY_CONTEXT = ("", "~")

VALUE_SPECS = (
    ValueSpec("account", _CARDS, ("payment", "", "")),
    ValueSpec(
        "account",
        ("DE## #### #### #### #### ##", "GB##^^^^##############", "ES" + "#" * 22),
        ("payment", ""),
    ),
    ValueSpec("account", ("#" * 8, "#" * 10, "#" * 12), ("payment",)),
    ValueSpec("contact", _PHONES, ("phone", *_ANY_CONTEXT)),
    ValueSpec(
        "contact",
        ("0## #### ####", "0# ## ## ## ##", "0### #######", "+## ## #### ####"),
        ("phone", ""),
    ),
    ValueSpec(
        "contact", ("#" * 10, "0" + "#" * 10, "###-####", "### ### ###"), ("phone",)
    ),
    ValueSpec("contact", _EMAILS, ("mail", "")),
    ValueSpec(
        "device",
        (":".join(["%%%%"] * 8), "2001:db8::%%%%:%%%", "fe80::%%%:%%%%:%%%%:%%%%"),
        ("network", ""),
    ),
    ValueSpec(
        "device",
        (*_MAC_ADDRESSES, "1##[.]##[.]#[.]##", "##.1##.#.1##"),
        ("network", ""),
    ),
    ValueSpec("identity", ("###-##-####",), ("person", *_ANY_CONTEXT)),
    ValueSpec("identity", _PASSPORTS, ("person",)),
    ValueSpec("identity", _DATES, ("birth",)),
    ValueSpec(
        "secret",
        (*_HASHES, "*" * 12, "*" * 20, "*" * 32, "~##!", "~_~#"),
        ("secret",),
        _ASSIGNMENT_TEMPLATES,
    ),
    ValueSpec(
        "secret",
        ("AKIA" + "&" * 16, "AKIA" + "^" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32),
        ("secret", "", "~"),
    ),
    ValueSpec(
        None,
        (*_CARDS, "#" * 8, "#" * 10, "#" * 12, "###-####", *_PASSPORTS),
        ("reference",),
    ),
    ValueSpec(
        None,
        (
            "#" * 8,
            "#" * 9,
            "1" + "#" * 9,
            "978-#-##-######-#",
            "978" + "#" * 10,
            *_PASSPORTS,
        ),
        _ANY_CONTEXT,
    ),
    ValueSpec(None, _DATES, ("reference", *_ANY_CONTEXT)),
    ValueSpec(
        None,
        (
            "19##-20##",
            "19## 19## 20## 20##",
            "###-###",
            "## ## ## ##",
            "1#:##:##",
            "##/##",
        ),
        _ANY_CONTEXT,
    ),
    ValueSpec(
        None,
        (
            "## ### ###",
            "### ### ###",
            "##.###.###",
            "###.##",
            "##.####",
            "#.########",
            "$####.##",
        ),
        _ANY_CONTEXT,
    ),
    ValueSpec(None, ("#.#.#.#", "#.##.#.###", "##.#.####"), ("reference",)),
    ValueSpec(None, ("3##.###.9##.###", "#.#.#.#.#.#"), _ANY_CONTEXT),
    ValueSpec(
        None,
        (*_HASHES, "%%%%%%%%-%%%%-%%%%-%%%%-" + "%" * 12),
        ("reference", *_ANY_CONTEXT),
        _PROSE_TEMPLATES + _ASSIGNMENT_TEMPLATES,
    ),
    ValueSpec(None, _NAMES, _ANY_CONTEXT, _ASSIGNMENT_TEMPLATES),
    ValueSpec(
        None, ("required", "forgotten", "changed", "~~"), ("secret", "mail", "phone")
    ),
)


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(char: str) -> str:
        if char == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        return rng.choice(_ALPHABETS.get(char, char))

    return "".join(map(expand_placeholder, template))


def _generate_phrase(spec: ValueSpec, rng: random.Random) -> tuple[str, str, str]:
    """Generate a random value and its surrounding context as ``(prefix, value, suffix)``."""
    value = _fill_template(rng.choice(spec.forms), rng)
    context = rng.choice(spec.contexts)
    if not context:
        return "", value, ""
    word = _fill_template(rng.choice(CONTEXT_WORDS.get(context, context).split()), rng)
    prefix, suffix = rng.choice(spec.phrasings).rsplit("{}", 1)
    return (
        prefix.format(rng.choice((word, word.capitalize(), word.upper()))),
        value,
        suffix,
    )


def generate_synthetic_examples(count: int, seed: int = 42) -> Iterator[Example]:
    """Yield sentences containing one or two generated values, with spans for the values that are PII."""
    rng = random.Random(seed)
    for _ in range(count):
        text, spans = "", []
        for spec in rng.choices(VALUE_SPECS, k=rng.randint(1, 2)):
            prefix, value, suffix = _generate_phrase(spec, rng)
            text += (
                "".join(
                    f"{word} " for word in rng.choices(_FILLERS, k=rng.randint(0, 8))
                )
                + prefix
            )
            if spec.kind:
                spans.append(Span(spec.kind, len(text), len(text) + len(value)))
            text += value + suffix + rng.choice((" ", " ", ", ", ". ", ".\n"))
        yield text + " ".join(rng.choices(_FILLERS, k=rng.randint(0, 3))), spans
