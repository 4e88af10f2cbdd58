"""Regex recognizers for PII: high-confidence patterns, and looser ones that generate candidates.

Every pattern runs in time linear in the text length, even on long runs of letters or digits.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "secret")

_CONTEXT_CHARS = 32

# Context keywords that indicate each kind of PII, followed by those that indicate a non-PII value.
_CONTEXT_PATTERNS = {
    "email": re.compile(r"mail|write|contact|reach"),
    "ip": re.compile(r"\bip|host|client|address|login|server"),
    "card": re.compile(r"card|visa|amex|karte|carte|tarjeta|paid|pay"),
    "phone": re.compile(r"phone|\bt[eé]l|call|mobil|fax|cell|contact"),
    "iban": re.compile(r"iban|account|konto|compte|cuenta|transfer|bank"),
    "ssn": re.compile(r"ssn|social|security|taxpayer"),
    "secret": re.compile(r"pass|pwd|secret|token|key|bearer|auth|credential"),
}
_NON_PII_CONTEXT_PATTERN = re.compile(
    r"\b(?:order|invoice|isbn|version|build|commit|sha|md5|checksum|serial|sku|part|total|price|"
    r"dated?|page|ref|tracking|timestamp|uuid|item|model)"
)
_ASSIGNMENT_PATTERN = re.compile(r"[=:] ?[\"']?$")


class Span(NamedTuple):
    """A text range in code points, with an exclusive `end`; `kind` is an index into `KINDS`."""

    start: int
    kind: int
    end: int


def extract_digits(value: str) -> str:
    """Return only the ASCII digits of a string."""
    return re.sub(r"[^0-9]+", "", value)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    doubled = digits[-2::-2].translate(str.maketrans("0123456789", "0246813579"))
    return sum(map(int, digits[::-2] + doubled)) % 10


def iban_remainder(value: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_card(value: str) -> bool:
    return (
        12 <= len(digits := extract_digits(value)) <= 19 and luhn_remainder(digits) == 0
    )


def _is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


def _is_ipv4(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_ipv6(value: str) -> bool:
    return value.count("::") == 1 or value.count(":") == 7


def _is_ssn(value: str) -> bool:
    return (
        re.match(r"(?!000|666|9)...(?!00)..(?!0000)", extract_digits(value)) is not None
    )


@dataclass(frozen=True)
class PatternRecognizer:
    """Extracts capture group 1 of each `pattern` match as a span of the given `kind`.

    `gate` is a much cheaper prefilter regex that must match every text `pattern` matches, and
    `check` validates a matched value. If a match may start exactly where the previous one ends but
    a guard in `pattern` prevents it, `adjoining` is the same pattern without that guard.
    """

    kind: str
    gate: str
    pattern: str
    check: Callable[[str], bool] = bool
    adjoining: str = r"(?!)"

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, str, Span]]:
        """Yield the row index, text and span of each match."""
        pattern = re.compile(self.pattern)
        adjoining = re.compile(self.adjoining)
        rows = pc.indices_nonzero(pc.match_substring_regex(texts, self.gate))
        for row, text in zip(rows.to_pylist(), texts.take(rows).to_pylist()):
            match = pattern.search(text)
            while match:
                yield row, text, Span(
                    match.start(1), KINDS.index(self.kind), match.end(1)
                )
                next_pos = max(match.end(), match.start() + 1)
                match = adjoining.match(text, next_pos) or pattern.search(
                    text, next_pos
                )

    def features(self, text: str, span: Span) -> list[float]:
        """Return `NUM_FEATURES` features describing a candidate's format and surrounding text."""
        value = text[span.start : span.end]
        before = text[max(0, span.start - _CONTEXT_CHARS) : span.start].lower()
        after = text[span.end : span.end + _CONTEXT_CHARS].lower()
        digits = extract_digits(value)
        groups = re.findall(r"[^\W_]+", value) or [""]
        return [
            *(recognizer == self for recognizer in CANDIDATE_RECOGNIZERS),
            self.check(value),
            len(value),
            len(digits),
            len(digits) / len(value),
            int(digits[:1] or -1),
            sum(map(str.isupper, value)) / len(value),
            len(set(value)),
            len(re.findall(r"[0-9][A-Za-z]|[A-Za-z][0-9]", value)) / len(value),
            len(groups),
            max(map(len, groups)),
            min(map(len, groups)),
            len(groups[-1]),
            "(" in value or "[" in value,
            "." in value,
            re.search(r"[0-9][ .,/-]?$", before) is not None,
            re.match(r"[ .,/:-]?[0-9]", after) is not None,
            _ASSIGNMENT_PATTERN.search(before) is not None,
            _CONTEXT_PATTERNS[self.kind].search(before) is not None,
            _CONTEXT_PATTERNS[self.kind].search(after) is not None,
            _NON_PII_CONTEXT_PATTERN.search(before) is not None,
        ]


_EMAIL = r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)"
_AT = r"(?: ?[\[(]at[\])] ?| at | @ )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
_KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-")

# Leftmost matches that pass validation are always treated as PII, regardless of the model.
HIGH_CONFIDENCE_RECOGNIZERS = (
    PatternRecognizer(
        "email", "@", rf"(?<![A-Za-z0-9._%+-]){_EMAIL}", adjoining=_EMAIL
    ),
    PatternRecognizer(
        "ip", r"\.[0-9]+\.[0-9]", r"(?<![0-9])([0-9]++(?:\.[0-9]++){3})", _is_ipv4
    ),
    PatternRecognizer(
        "card", r"[0-9]([ -]?[0-9]){11}", r"([0-9](?:[ -]?[0-9])++)", _is_card
    ),
    PatternRecognizer("phone", r"\+[0-9]", r"(\+[0-9][ ().0-9-]+[0-9])", _is_phone),
)

# Tuned for recall. Patterns wrapped in a lookahead can also produce overlapping spans.
CANDIDATE_RECOGNIZERS = (
    PatternRecognizer(
        "email",
        r"[\[(](at|dot)[\])]| dot | @ ",
        rf"(?<![\w.+-])([\w.+-]++{_AT}[\w-]++(?:{_DOT}[a-z][\w-]++)++)",
    ),
    PatternRecognizer(
        "ip",
        r":[0-9A-Fa-f]*:",
        r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?![\w:])",
        _is_ipv6,
    ),
    PatternRecognizer(
        "card",
        r"[0-9]([ ./-]?[0-9]){12}",
        r"(?<!\w)(?=([0-9]{13,19}|[0-9]{4}(?:[ ./-][0-9]{4,6}){2,3})(?!\w))",
        _is_card,
    ),
    PatternRecognizer(
        "phone",
        r"[0-9]([ ()./-]{0,2}[0-9]){6}",
        r"(?<![\w+(])(?=((?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)[0-9]{2,8}(?:[ .-]?[0-9]{2,4}){1,3})"
        r"(?!\w))",
        _is_phone,
    ),
    PatternRecognizer(
        "iban",
        r"[A-Z]{2}[0-9]{2}",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b",
        lambda value: iban_remainder(value) == 1,
    ),
    PatternRecognizer(
        "ssn",
        r"[0-9]{2}[ -]?[0-9]{4}",
        r"\b([0-9]{3}([ -]?)[0-9]{2}\2[0-9]{4})\b",
        _is_ssn,
    ),
    PatternRecognizer(
        "secret", r"[=:]", r"\w[\"']? ?[=:] ?[\"']?([^\s\"',;/][^\s\"',;]{5,}+)"
    ),
    PatternRecognizer(
        "secret",
        r"[0-9_]|[A-Z]{16}",
        r"(?<![\w-])(?=[\w-]*?[0-9_]|[A-Z]{16})([A-Za-z0-9_-]{16,}+)(?!\w)",
        lambda value: value.startswith(_KEY_PREFIXES),
    ),
)

NUM_FEATURES = len(CANDIDATE_RECOGNIZERS[0].features("a", Span(0, 0, 1)))


def find_high_confidence_spans(texts: pa.Array) -> Iterator[tuple[int, Span]]:
    """Yield `(row, span)` for each `HIGH_CONFIDENCE_RECOGNIZERS` match that passes validation."""
    for recognizer in HIGH_CONFIDENCE_RECOGNIZERS:
        for row, text, span in recognizer.spans(texts):
            if recognizer.check(text[span.start : span.end]):
                yield row, span


def find_candidate_spans(texts: pa.Array) -> tuple[list[tuple[int, Span]], np.ndarray]:
    """Return `(row, span)` for all `CANDIDATE_RECOGNIZERS` matches, and their feature matrix."""
    locations, features = [], []
    for recognizer in CANDIDATE_RECOGNIZERS:
        for row, text, span in recognizer.spans(texts):
            locations.append((row, span))
            features.append(recognizer.features(text, span))
    return locations, np.array(features, np.float32).reshape(-1, NUM_FEATURES)
