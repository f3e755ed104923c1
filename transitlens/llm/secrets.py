"""Secrets in texts: known forms, and strings that pass a battery of randomness tests."""

from __future__ import annotations

import math
import re
from collections import Counter

from transitlens.llm.spans import Span

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")
FALSE_DISCOVERY_RATE = 0.001
#: Normal deviate beyond which a test rejects randomness.
REJECT = 3.3

_SEPARATOR = re.compile(r"[:=]")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}+")
#: Encodings from the narrowest alphabet to the widest, symbols in order of value.
ENCODINGS = {
    "decimal": "0123456789",
    "hex": "0123456789abcdef",
    "upper hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "upper": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "url base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
_VALUES = {name: {c: i for i, c in enumerate(symbols)} for name, symbols in ENCODINGS.items()}
#: In ordinary text a character is of the same class as the one before it with this probability.
SAME_CLASS = 0.95


def _class(c: str) -> tuple[int, int]:
    """Class of a character and the class's size."""
    return (0, 26) if c.islower() else (1, 26) if c.isupper() else (2, 10) if c.isdigit() else (3, 4)


def evidence(token: str, alphabet: int) -> float:
    """Log likelihood ratio of uniform symbols against ordinary text; grows with the length of a random token."""
    total, before = 0.0, None
    for c in token:
        kind, size = _class(c)
        share = 0.25 if before is None else SAME_CLASS if kind == before else (1 - SAME_CLASS) / 3
        total += math.log(size / (share * alphabet))
        before = kind
    return total


def looks_random(token: str, encoding: str) -> bool:
    """Whether uniformity, runs and serial correlation all agree with random symbols of ``encoding``."""
    values = [_VALUES[encoding][c] for c in token]
    n, size = len(values), len(ENCODINGS[encoding])
    counts = Counter(values)
    chi = sum(v * v for v in counts.values()) * size / n - n
    if abs(chi - (size - 1)) > REJECT * math.sqrt(2 * (size - 1) * (n - 1) / n):
        return False
    high = [2 * v >= size for v in values]
    runs = 1 + sum(a != b for a, b in zip(high, high[1:], strict=False))
    if abs(runs - (n + 1) / 2) > REJECT * math.sqrt(n - 1) / 2:
        return False
    mean = sum(values) / n
    spread = sum((v - mean) ** 2 for v in values)
    serial = sum((a - mean) * (b - mean) for a, b in zip(values, values[1:], strict=False))
    return spread > 0 and abs(serial / spread + 1 / n) <= REJECT / math.sqrt(n)


def _random_tokens(text: str) -> list[Span]:
    """Random-looking tokens of one text, with the share of false ones held at ``FALSE_DISCOVERY_RATE``.

    All candidates of the text count as tests: the k-th strongest needs evidence
    of (candidates / k) / rate, which a short token can't reach among many.
    """
    tested = 0
    strong = []
    for match in _CANDIDATE.finditer(text):
        tested += 1
        token = match[0].rstrip("=")
        if token.isalpha() and (token.islower() or token[1:].islower()):
            continue
        used = set(token)
        encoding = next((name for name, values in _VALUES.items() if used <= values.keys()), None)
        if encoding and (weight := evidence(token, len(ENCODINGS[encoding]))) > 0 and looks_random(token, encoding):
            strong.append((weight, match.start(), match.start() + len(token)))
    strong.sort(reverse=True)
    chosen = max(
        (k for k, s in enumerate(strong, 1) if s[0] >= math.log(tested / (k * FALSE_DISCOVERY_RATE))), default=0
    )
    return [("random", a, b) for _, a, b in strong[:chosen]]


def _assignments(text: str) -> list[Span]:
    """Named values, looked for around separators because those are rare."""
    found, done = [], 0
    for separator in _SEPARATOR.finditer(text):
        end = separator.start()
        if end < done:
            continue
        while end > done and text[end - 1] == " ":
            end -= 1
        end -= end > done and text[end - 1] in "\"'"
        name = next((n for n in _NAMES if text[max(done, end - len(n)) : end].lower() == n), None)
        if name and (match := _ASSIGN.match(text, end - len(name))):
            done = match.end()
            if len(match[2]) >= 6:
                found.append(("assign", *match.span()))
    return found


def find_secrets(text: str) -> list[Span]:
    """Spans of all ``KINDS``, by start, then by kind as listed there.

    ``assign`` is a value given to a password, secret, token or key, ``access`` an
    access key id, ``hex`` a long hexadecimal number and ``random`` any other
    token that the randomness tests single out. The empty text has none.
    """
    found = _assignments(text)
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    found += _random_tokens(text)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))
