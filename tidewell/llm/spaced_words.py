"""Encoding texts word by word, with each distinct word encoded once.

The split pattern of byte-level BPE vocabularies begins a new match at every space that stands
between two characters that are not white space. A text can therefore be cut there, and a word
together with the space before it always gives the same ids.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

#: Longest stretch of text that is split at once, in characters.
STRETCH = 1 << 20
#: Distinct words kept per worker process (about 120 MB). Frequent words come early and stay.
REMEMBERED = 600_000

_CUT = re.compile(r"(?<=\S)(?= \S)")


def stretches(text: str) -> Iterator[str]:
    """Cut a long text, at places where cutting changes no match, into bounded stretches."""
    at = 0
    while at < len(text):
        cut = _CUT.search(text, at + STRETCH) if at + STRETCH < len(text) else None
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


def _parts(text: str) -> tuple[str, list[str]]:
    """A first part, and the parts that follow one space each, cut only where that is safe."""
    first, *rest = _CUT.split(text)
    if len(first) > 1 and first[0] == " " and not first[1].isspace():
        return "", [first[1:], *(part[1:] for part in rest)]
    return first, [part[1:] for part in rest]


class WordEncoder:
    """Turns texts into bytes with a function that encodes many distinct strings at once."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], remembered: int = REMEMBERED) -> None:
        self._encode, self._remembered = encode, remembered
        self._known: dict[str, bytes] = {}

    def texts(self, texts: list[str | None]) -> Iterator[bytes]:
        """The encoded form of each text, in order; a null counts as an empty text."""
        group: list[str] = []
        size = 0
        for text in texts:
            if text and len(text) > STRETCH:
                yield from self._group(group)
                group, size = [], 0
                yield b"".join(b"".join(self._group([part])) for part in stretches(text))
                continue
            group.append(text or "")
            size += len(text or "")
            if size > STRETCH:
                yield from self._group(group)
                group, size = [], 0
        yield from self._group(group)

    def _group(self, group: list[str]) -> Iterator[bytes]:
        known = self._known
        split = [(first, rest) for first, *rest in (text.split(" ") for text in group)]
        new = set().union(*(rest for _, rest in split)).difference(known)
        # Two white-space characters in a row belong together if the first of them is a space.
        odd = {word for word in new if not word or word[0].isspace()}
        if odd:
            split = [(first, rest) if odd.isdisjoint(rest) else _parts(text) for text, (first, rest) in zip(group, split)]
            new = set().union(*(rest for _, rest in split)).difference(known)
        words = list(new)
        found = self._encode([" " + word for word in words] + [first for first, _ in split])
        known.update(zip(words, found))
        out = [
            first + b"".join(map(known.__getitem__, rest))
            for first, (_, rest) in zip(found[len(words) :], split)
        ]
        if len(known) > self._remembered:
            for word in words:
                del known[word]
        yield from out
