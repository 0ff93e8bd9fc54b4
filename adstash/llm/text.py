"""Reading texts word by word in bounded blocks, with results kept for repeated words."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

#: Unicode white space, for use inside a character class.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Characters of a block, before it is drawn out to the end of a word.
BLOCK = 1 << 16
_BLOCKS = re.compile(f"(?s).{{1,{BLOCK}}}[{WHITE}]*[^{WHITE}]*")


def blocks(text: str) -> Iterator[str]:
    """The text in pieces that end with a word, so no word and no run of white space is cut."""
    return (m[0] for m in _BLOCKS.finditer(text)) if len(text) > BLOCK else iter((text,))


class Remembered(dict):
    """Results of a function of short strings, at most ``most`` of them.

    When half as many are new, those from before are forgotten.  A string that is used again
    in the meantime counts as new, so frequent words stay.
    """

    def __init__(self, function: Callable[[str], object], most: int = 400_000, longest: int = 64):
        super().__init__()
        self.function, self.most, self.longest = function, most, longest
        self.before: dict[str, object] = {}

    def __missing__(self, key: str) -> object:
        value = self.before.get(key)
        if value is None:
            value = self.function(key)
        if len(key) <= self.longest:
            if len(self) >= self.most // 2:
                self.before = dict(self)
                self.clear()
            self[key] = value
        return value


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
