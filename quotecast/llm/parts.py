"""Cuts texts into short parts that tokenise on their own, so that each different part is tokenised once."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

SEGMENT_CHARS = 1 << 20


def boundaries(pieces: Iterable[str]) -> re.Pattern:
    """Places where both a byte-level tokeniser and one with these pieces (a space written as such) always end a token.

    That is before a space or line break that follows another kind of character, and before a punctuation
    mark that follows an ASCII letter; if a piece reaches over such a place, that character is left out.
    """
    pieces = list(pieces)
    blanks = [c for c in " \n" if not any(re.search(r"\S" + c, p) for p in pieces)]
    marks = [c for c in ".,;:!?" if not any(re.search("[A-Za-z]" + re.escape(c), p) for p in pieces)]
    places = [rf"(?<={before})(?=[{re.escape(''.join(after))}])" for before, after in ((r"\S", blanks), ("[A-Za-z]", marks)) if after]
    return re.compile("|".join(places) or "(?!)")


def segments(text: str, boundary: re.Pattern, limit: int = SEGMENT_CHARS) -> Iterator[str]:
    """Cut a long text where parts begin anyway, so that only so many parts are held at once."""
    start = 0
    while len(text) - start > limit:
        cut = boundary.search(text, start + limit)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text
