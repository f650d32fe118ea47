"""Encode texts by pieces whose token ids depend on nothing around them.

Byte-level pre-tokenizers split text into words, and words have the same ids wherever they
stand.  In a text without two white-space characters in a row, a word always ends before a
space or a line end.  Cut there, a text falls into pieces that are remembered whole, so that a
piece seen before costs one look-up.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence

import regex

#: Splits text into the words within which byte-level BPE merges apply.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters of text whose new pieces are learned in one go.
LEARNED_TOGETHER = 500_000

_WIDE_GAP = re.compile(r"\s\s")
split_words = regex.compile(WORD_PATTERN).findall


class Memory:
    """Results of ``compute`` for strings, of which at most ``most`` are remembered.

    There are two generations.  Whatever is asked for moves to the younger one; when that is half of
    ``most``, it becomes the older one, and what nobody has asked for since is forgotten.  So common
    strings stay, in any order of texts, and those that occur once are soon gone.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable[bytes]], most: int):
        self.compute, self.most = compute, most
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def learn(self, new: Iterable[str]) -> dict[str, bytes]:
        """Results for strings that are not in the younger generation."""
        new, old = set(new), self.old
        found = {x: old[x] for x in new if x in old}
        unknown = list(new.difference(found))
        found.update(zip(unknown, self.compute(unknown)) if unknown else ())
        self.young.update(found)
        if len(self.young) > self.most // 2:
            self.old, self.young = self.young, {}
        return found

    def all(self, strings: list[str]) -> list[bytes]:
        """Results for a list of strings."""
        found = list(map(self.young.get, strings))
        if None in found:
            gaps = [i for i, x in enumerate(found) if x is None]
            learned = self.learn(strings[i] for i in gaps)
            for i in gaps:
                found[i] = learned[strings[i]]
        return found


class PieceEncoder:
    """Turn texts into packed token ids, little-endian unsigned 32-bit integers.

    ``encode_word`` returns the packed ids of one word; it is called for words that are not
    remembered.  ``encode_text`` does the same for a whole text and is called for those that hold a
    ``special`` string.  Of pieces and words up to ``most`` each are remembered.
    """

    def __init__(self, encode_word: Callable[[str], bytes], encode_text: Callable[[str], bytes], special: Iterable[str] = (), most: int = 1_000_000):
        self.encode_text, self.special = encode_text, tuple(special)
        self.words = Memory(lambda new: map(encode_word, new), most)
        #: Keys lack the space that stands before the piece, unless the piece starts a line.
        self.pieces = Memory(self._put_together, most)

    def _put_together(self, pieces: list[str]) -> Iterator[bytes]:
        """Ids of pieces from those of their words."""
        words, ends = [], []
        for x in pieces:
            words += split_words(x if x[:1] == "\n" else " " + x)
            ends.append(len(words))
        ids, start = self.words.all(words), 0
        for end in ends:
            yield ids[start] if end == start + 1 else b"".join(ids[start:end])
            start = end

    def packed(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of whole texts, one after the other."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= LEARNED_TOGETHER:
                yield from self._group(group)
                group, size = [], 0
        yield from self._group(group)

    def _group(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of some texts, whose new pieces are encoded together."""
        known, out, waiting = self.pieces.young.get, [], []
        for text in texts:
            if any(special in text for special in self.special):
                out.append(([self.encode_text(text)], []))
            elif _WIDE_GAP.search(text):
                out.append((self.words.all(split_words(text)), []))
            else:
                # The first piece has no space before it.
                first, *pieces = text.replace("\n", " \n").split(" ")
                found = list(map(known, pieces))
                if None in found:
                    gaps = [i for i, x in enumerate(found) if x is None]
                    waiting.append((found, gaps, [pieces[i] for i in gaps]))
                out.append((self.words.all(split_words(first)), found))
        if waiting:
            learned = self.pieces.learn(x for _, _, missing in waiting for x in missing)
            for found, gaps, missing in waiting:
                for i, x in zip(gaps, missing):
                    found[i] = learned[x]
        for start, found in out:
            yield b"".join(start) + b"".join(found)


def pack(ids: Sequence[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)
