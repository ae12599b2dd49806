"""Personal data in text, also when it is disguised.

E-mail and IP addresses, card and phone numbers are found by pattern.  To see
through disguises, a chain of small transducers rewrites the text: look-alike
and full-width characters become plain ones, spelled digits become digits,
"name (at) example dot com" becomes an address.  Each rewritten character
keeps the stretch of source characters it came from, so what the same
patterns find in the rewritten text maps back to exact places in the source.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

from pyspark.sql import DataFrame

from verlake.llm.spans import Span, find_spans

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

#: Cyrillic and Greek letters that look like Latin ones, above the letters they look like.
_LOOKS = "аеорсухіјѕһԁԛԝАВЕКМНОРСТХІЈЅαορνικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ"
_LATIN = "aeopcyxijshdqwABEKMHOPCTXIJSaopvikABEZHIKMNOPTYX"
_LOOKALIKE = dict(zip(_LOOKS, _LATIN, strict=True))
#: Characters without width: soft hyphen, zero-width space and joiners, word joiner, byte order mark.
_INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
_DIGITS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = "(?:" + "|".join(_DIGITS) + ")"

_SPELLED = re.compile(rf"(?:\bplus[\x20-]+)?\b{_DIGIT}(?:[\x20,-]+{_DIGIT})+\b", re.IGNORECASE)
_AT = r"(?:[\x20]*[\[({<][\x20]*(?:at|@)[\x20]*[\])}>][\x20]*)"
_DOT = r"(?:[\x20]*[\[({<][\x20]*(?:dot|\.)[\x20]*[\])}>][\x20]*|[\x20]+dot[\x20]+)"
#: An address of which "at", "dot" or both are written out; a bare "at" counts only with a written "dot".
_ADDRESS = re.compile(rf"[A-Za-z0-9_%+-]+(?:(?:\.|{_DOT})[A-Za-z0-9_%+-]+)*+(?:(?:{_AT}|@)[A-Za-z0-9-]+(?:(?:\.|{_DOT})[A-Za-z0-9-]+)+|[\x20]+at[\x20]+[A-Za-z0-9-]+(?:{_DOT}[A-Za-z0-9-]+)+)", re.IGNORECASE)
_AT_OR_DOT = re.compile(rf"({_AT}|[\x20]+at[\x20]+)|({_DOT})", re.IGNORECASE)

_ODD = rf"[{_LOOKS}{_INVISIBLE}\uff01-\uff5e\U0001d7ce-\U0001d7ff\u2460-\u2468\u2080-\u2089\u2070\u00b9\u00b2\u00b3\u2074-\u2079]"
_WORDS = rf"[\[({{<]\x20*(?:at|@|dot|\.)\x20*[\])}}>]|\bdot\b|\b{_DIGIT}[\x20,-]+{_DIGIT}[\x20,-]+{_DIGIT}\b"
_DISGUISED = re.compile(f"{_ODD}|{_WORDS}", re.IGNORECASE)
#: What every text with a span matches.
WORTH = r"[@0-9\x{ff01}-\x{ff5e}\x{1d7ce}-\x{1d7ff}\x{2460}-\x{2468}\x{2080}-\x{2089}\x{2070}\x{2074}-\x{2079}]|(?i:\bdot\b|[\[({<]\x20*(?:at|dot)|" + rf"\b{_DIGIT}[\x20,-]+{_DIGIT}[\x20,-]+{_DIGIT}\b)"


def _emails(text: str) -> list[tuple[int, int]]:
    """Addresses by their @ signs, so that long runs without one are passed over once."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            out.append((start, m.end()))
            done = m.end()
        at = text.find("@", max(at + 1, done))
    return out


def luhn(digits: str) -> bool:
    """The check digit rule of card numbers."""
    double = [d * 2 - 9 * (d > 4) for d in map(int, digits[-2::-2])]
    return (sum(double) + sum(map(int, digits[::-2]))) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly."""
    out = [("email", a, b) for a, b in _emails(text)]
    out += [("ip", m.start(), m.end()) for m in _IP.finditer(text) if all(len(x := p.lstrip("0")) <= 3 and int(x or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            out.append(("card", m.start(), m.end()))
    out += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return out


class Rewritten:
    """A text with the source stretch of each of its characters."""

    def __init__(self, text: str, starts: list[int] | None = None, ends: list[int] | None = None):
        self.text = text
        self.starts = starts if starts is not None else list(range(len(text)))
        self.ends = ends if ends is not None else list(range(1, len(text) + 1))

    def replace(self, pattern: re.Pattern, new: Callable[[re.Match], str]) -> Rewritten:
        """Each match replaced; all new characters stand for the whole match."""
        text, starts, ends, done = [], [], [], 0
        for m in pattern.finditer(self.text):
            a, b = m.span()
            into = new(m)
            text += [self.text[done:a], into]
            starts += self.starts[done:a] + [self.starts[a]] * len(into)
            ends += self.ends[done:a] + [self.ends[b - 1]] * len(into)
            done = b
        return Rewritten("".join([*text, self.text[done:]]), starts + self.starts[done:], ends + self.ends[done:])

    def source(self, a: int, b: int) -> tuple[int, int]:
        return self.starts[a], self.ends[b - 1]


_ODD_CHARACTER = re.compile(_ODD)


def _plain_character(m: re.Match) -> str:
    x = m[0]
    return "" if x in _INVISIBLE else _LOOKALIKE.get(x) or unicodedata.normalize("NFKC", x)


def _digits(m: re.Match) -> str:
    words = re.findall(r"[a-z]+", m[0].lower())
    return "".join("+" if w == "plus" else _DIGITS[w] for w in words)


def _address(m: re.Match) -> str:
    return _AT_OR_DOT.sub(lambda x: "@" if x[1] else ".", m[0])


def find_personal_data(text: str) -> tuple[list[Span], list[Span]]:
    """Identifiers written plainly, and further ones that show only once disguises are undone."""
    plain = plain_spans(text)
    if not _DISGUISED.search(text):
        return plain, []
    clear = Rewritten(text).replace(_ODD_CHARACTER, _plain_character).replace(_SPELLED, _digits).replace(_ADDRESS, _address)
    more = []
    for kind, a, b in plain_spans(clear.text):
        a, b = clear.source(a, b)
        if not any(k == kind and x <= a and b <= y for k, x, y in plain):
            more.append((kind, a, b))
    return plain, more


def scan_personal_data(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Personal data in every whole text; columns as in :func:`find_spans`."""
    return find_spans(docs, find_personal_data, KINDS, WORTH, key)
