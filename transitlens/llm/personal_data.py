"""Personal data by anchor expansion.

One automaton pass finds at-signs, digits, schemes and words that announce an
account number. Local parsers then expand each anchor to the whole address or
number and validate it, so most of a text is never looked at again.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick

from transitlens.llm.spans import Span

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "iban")

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_NUMERIC = re.compile(r"[0-9 ().+-]+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")
_IBAN = re.compile(r"[\s:.#-]{0,10}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, "digit")
    found.add_word("@", "at")
    found.add_word("://", "scheme")
    for cue in ("IBAN", "Iban", "iban"):
        found.add_word(cue, "iban")
    found.make_automaton()
    return found


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def valid_card(text: str) -> bool:
    """16 to 19 digits whose Luhn sum is a multiple of ten."""
    digits = _digits(text)[::-1]
    return 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def valid_iban(text: str) -> bool:
    """The rearranged number leaves 1 when divided by 97."""
    compact = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _numbers(text: str, start: int, end: int) -> list[Span]:
    """Addresses, cards and phone numbers in a stretch of digits and their separators."""
    found = [("ip", *m.span()) for m in _IP.finditer(text, start, end) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text, start, end) if valid_card(m[0])]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text, start, end) if 8 <= len(_digits(m[0])) <= 15]
    return found


def find_personal_data(text: str) -> list[Span]:
    """Spans of all ``KINDS``, by kind as listed there, then by start.

    Emails, IPv4 addresses, Luhn-valid card numbers and international phone
    numbers are found anywhere; ``login`` is the part of a URL from its scheme's
    colon through user, password and host; ``iban`` is an account number that
    follows its name and has valid check digits. The empty text has none.
    """
    found: list[Span] = []
    email_end = numbers_end = 0
    for end, anchor in _anchors().iter(text):
        if anchor == "digit":
            if end >= numbers_end:
                numbers_end = _NUMERIC.match(text, end).end()
                found += _numbers(text, end - (end > 0 and text[end - 1] == "+"), numbers_end)
        elif anchor == "at":
            start = end
            while start > email_end and text[start - 1] in _LOCAL:
                start -= 1
            if start < end and (match := _EMAIL.match(text, start)):
                found.append(("email", *match.span()))
                email_end = match.end()
        elif anchor == "scheme":
            if match := _LOGIN.match(text, end - 2):
                found.append(("login", *match.span()))
        elif (match := _IBAN.match(text, end + 1)) and valid_iban(match[1]):
            found.append(("iban", *match.span(1)))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))
