"""Split texts into pre-tokens and remember the ids of each one.

Byte-level BPE never merges across pre-tokens, so a text's ids are the ids of
its pre-tokens in order, and a frequent pre-token needs encoding only once per
worker.
"""

import regex

#: The split pattern that belongs to the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

split = regex.compile(PATTERN).findall


class IdMemo(dict):
    """Little-endian ids of each pre-token, filled on first use and emptied when full.

    ``encode`` gives the id bytes of one pre-token.  Pre-tokens beyond
    ``longest`` characters are encoded each time, which bounds the memory.
    """

    def __init__(self, encode, entries: int = 300_000, longest: int = 64):
        super().__init__()
        self.encode, self.entries, self.longest = encode, entries, longest

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(piece) <= self.longest:
            if len(self) >= self.entries:
                self.clear()
            self[piece] = ids
        return ids

    def ids(self, text: str | None) -> bytes:
        """Ids of a whole text (null counts as empty)."""
        return b"".join(map(self.__getitem__, split(text or "")))


class Memo(dict):
    """Results of ``make`` by key, in bounded memory.

    When ``entries`` are held, they become the former ones, and a former one
    that is asked for again is taken back; the others go at the next turn.  So
    frequent keys stay.  Results of keys beyond ``longest`` characters are not kept.
    """

    def __init__(self, make, entries: int = 160_000, longest: int = 64):
        super().__init__()
        self.make, self.entries, self.longest = make, entries, longest
        self.former: dict = {}

    def __missing__(self, key: str):
        value = self.former.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= self.longest:
            if len(self) >= self.entries:
                self.former = dict(self)
                self.clear()
            self[key] = value
        return value
