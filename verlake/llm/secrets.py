"""Secrets in text: fixed formats, and values that would be costly to guess.

Keys with a known shape are found by pattern.  Beyond these, any value named
as a password or key is measured by how many guesses it would take: the
cheapest way to cut it into dictionary words, dates, repeats, keyboard walks
and brute-force stretches, found by dynamic programming.  Prose after such a
word ("the password is required") is cheap to guess and stays out.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import cached_property

from pyspark.sql import DataFrame

from verlake.llm.pieces import SPACE, Pieces
from verlake.llm.spans import Span, find_spans

KINDS = ("assign", "access", "hex", "guess")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: A value stands between matching quotes, or ends at white space, a quote or an angle bracket.
_VALUE = re.compile(r"""(["'`])((?:(?!\1)[^\s\\]|\\\S){6,}+)\1|["'`]?([^\s"'`<>]{6,})""")
#: A name, its parts joined by '_', '-' or '.', and what separates it from its value.
_NAME = re.compile(r"""(?<![\w.-])([\w.-]++(?:\x20key(?![\w.-]))?+)["']?(?:\x20*(?:[:=]|->|=>)\x20*|\x20+is:?\x20+)""", re.IGNORECASE | re.ASCII)
#: Where a part of a name begins or ends, also as in dbPassword.
_EDGE = r"(?:(?<![A-Za-z])|(?![A-Za-z])|(?<=[a-z])(?=[A-Z]))"
#: A part of a name that tells a credential.
_CREDENTIAL = re.compile(_EDGE + r"(?i:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_ .-]?key|credentials?|auth[_ .-]?key)" + _EDGE)
#: What every text with a span of any kind matches.
WORTH = r"(?i:pass|pwd|secret|token|api[_ .-]?key|credential|auth[_ .-]?key)|AKIA|[0-9a-f]{24}"

_DATE = re.compile(r"(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d")
_REPEAT = re.compile(r"(.{1,8}?)\1+")
#: Rows of a keyboard, the alphabet and the digits; a walk follows one of them either way.
_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz", "0123456789")
#: Usual stand-ins for letters.
_LEET = str.maketrans("@4831!05$7", "aaebiiosst")


class GuessCost:
    """Guesses needed for a value, as a power of ten.

    ``words`` are dictionary words, the most common first; a word costs its
    rank.  Values are cut into stretches of at most ``longest`` characters.
    """

    def __init__(self, words: list[str], longest: int = 24):
        self.rank = {}
        for w in words:
            self.rank.setdefault(w, len(self.rank) + 1)
        self.longest = longest

    @cached_property
    def next_to(self) -> frozenset[str]:
        return frozenset(a + b for row in _ROWS for line in (row, row[::-1]) for a, b in zip(line, line[1:]))

    def _stretches(self, value: str) -> dict[int, list[tuple[int, float]]]:
        """For each end, the starts of recognised stretches with their cost."""
        out: dict[int, list[tuple[int, float]]] = {}
        add = lambda a, b, cost: out.setdefault(b, []).append((a, cost))
        low, n = value.lower(), len(value)
        plain = low.translate(_LEET)
        since = until = 0
        for a in range(n):
            for b in range(a + 3, min(n, a + self.longest) + 1):
                for text, extra in ((low, 0.0), (plain, 0.5)):
                    if rank := self.rank.get(text[a:b]):
                        add(a, b, math.log10(rank + 1) + extra + 0.3 * (value[a:b] != low[a:b]))
            if m := _DATE.match(value, a):
                add(a, m.end(), math.log10(365 * 120) if m.end() - a > 4 else 2.1)
            # A late start within a long repeat is no cheaper than the early ones.
            if (a >= until or a < since + 256) and (m := _REPEAT.match(value, a)):
                unit = len(m[1])
                add(a, m.end(), 1.5 * unit + math.log10((m.end() - a) // unit))
                if m.end() > until:
                    since, until = a, m.end()
        a = 0
        for b in range(1, n + 1):
            if b == n or low[b - 1 : b + 1] not in self.next_to:
                if b - a >= 3:
                    add(a, b, 1.7 + math.log10(b - a))
                a = b
        return out

    def __call__(self, value: str) -> float:
        """The cheapest cut; each further stretch costs an extra factor for guessing the cut itself."""
        found = self._stretches(value)
        letters = sum(n for n, kind in ((10, str.isdigit), (26, str.islower), (26, str.isupper)) if any(map(kind, value))) + 20 * (not value.isalnum())
        each = math.log10(max(10, letters))
        best = [0.0] + [math.inf] * len(value)
        brute = [False] * (len(value) + 1)
        for end in range(1, len(value) + 1):
            best[end], brute[end] = best[end - 1] + each + 0.3 * (not brute[end - 1]), True
            for start, cost in found.get(end, ()):
                if best[start] + cost + 0.3 < best[end]:
                    best[end], brute[end] = best[start] + cost + 0.3, False
        return best[-1]


def common_words(pieces: Pieces) -> list[str]:
    """Whole words of a public vocabulary, the most common first."""
    return [w[1:].lower() for w, _ in sorted(pieces.ids.items(), key=lambda x: -pieces.score[x[1]]) if w[0] == SPACE and len(w) > 3 and w[1:].isalpha()]


def named_values(text: str) -> Iterator[tuple[int, int, int]]:
    """Values named as a credential: start, end, and the end without punctuation that may follow the value."""
    at = 0
    for name in _NAME.finditer(text):
        if name.start() >= at and _CREDENTIAL.search(name[1]) and (m := _VALUE.match(text, name.end())):
            a, at = m.span(2 if m[1] else 3)
            yield a, at, at if m[1] else a + len(m[3].rstrip(".,;:!?)"))


def costly(value: str, cost: GuessCost, least: float) -> bool:
    """Whether a value of any length takes 10 ** ``least`` guesses or more."""
    # Cutting a value off adds less than 50 to the cost of its beginning, so most long ones need no more than that.
    return len(value) > 256 and cost(value[:256]) >= least + 50 or cost(value) >= least


def find_secrets(text: str, cost: GuessCost, least: float = 8.0) -> tuple[list[Span], list[Span]]:
    """Spans of fixed formats; then further named values, if they take 10 ** ``least`` guesses or go on after such a span."""
    assigned = [m for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    plain = [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    plain += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    until = {a: b for _, a, b in plain} | {m.start(2): m.end(2) for m in assigned}
    plain = [("assign", m.start(), m.end()) for m in assigned] + plain
    more = [("guess", a, b) for a, b, last in named_values(text) if (b > until[a] if a in until else costly(text[a:last], cost, least))]
    return plain, more


def scan_secrets(docs: DataFrame, pieces: Pieces, least: float = 8.0, key: str = "doc_id") -> DataFrame:
    """Secrets in every whole text; columns as in :func:`find_spans`.

    ``assign`` is a named value of six characters or more, ``access`` a key id
    with a fixed beginning, ``hex`` a run of 24 hexadecimal digits or more,
    ``guess`` a named value that only its guess cost gives away, or the whole
    of one that goes on where its span of another kind ends.
    """
    cost = GuessCost(common_words(pieces))
    return find_spans(docs, lambda text: find_secrets(text, cost, least), KINDS, WORTH, key, counted=KINDS[:3])
