"""Byte-level BPE encoding and decoding by a deterministic automaton over tokens.

The automaton starts with one state in which every byte may follow every byte.  Each merge
``u v -> w`` is then built in as a gadget: the state behind ``u`` loses its arc ``v``, every
state with an arc ``u`` gains an arc ``w``, and ``w`` leads to a copy of the state behind
``v``.  After all merges exactly one path spells any byte string, and the labels along it are
the string's BPE tokens.  All arcs with one label lead to one state, so a state is named by
the token behind it.

States share nearly all arcs with those they were copied from.  A gadget therefore records
only what it removes and copies; the arc between two tokens is resolved through these records
once and then kept in the transition table.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
import regex

from solarlens.llm.text_pieces import WORD_PATTERN

def byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class TokenAutomaton:
    """Gadget records of the merges, and the transition table that grows from them."""

    labels: dict[int, bytes]
    special: dict[str, int]
    ids: dict[bytes, int] = field(init=False)
    steps: int = 0
    parts: dict[int, tuple[int, int, int]] = field(default_factory=dict)
    removed: dict[tuple[int, int], int] = field(default_factory=dict)
    table: dict[tuple[int, int], bool] = field(default_factory=dict)
    most_arcs: int = 200_000

    def __post_init__(self) -> None:
        self.ids = {label: i for i, label in self.labels.items() if len(label) == 1}
        self.longest = max(map(len, self.labels.values()))
        self.words = regex.compile(WORD_PATTERN)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def add_merge(self, left: int, right: int, merged: int) -> None:
        """Build the gadget of the next merge into the automaton.

        A merge whose two tokens never meet changes nothing.
        """
        self.steps += 1
        if self.has_arc(left, right, self.steps):
            self.removed[left, right] = self.steps
            self.parts[merged] = left, right, self.steps
            self.ids[self.labels[merged]] = merged

    def has_arc(self, state: int, token: int, step: int) -> bool:
        """Whether ``token`` could follow ``state`` before merge number ``step`` was built in."""
        while True:
            if self.removed.get((state, token), step) < step:
                return False
            a, b = self.parts.get(state), self.parts.get(token)
            if a is None and b is None:
                return True
            if a is None or (b is not None and b[2] >= a[2]):
                token, step = b[0], b[2] + 1
            else:
                state, step = a[1], a[2]

    def encode_word(self, word: bytes) -> list[int]:
        """Follow the automaton over the bytes of one word.

        From each state the longest label with an arc is tried first.  A position from which no
        path goes on is given up for good: only one state can be reached there.
        """
        ids, table, size = self.ids, self.table, len(word)
        if word in ids:
            return [ids[word]]
        path: list[int] = []
        ends, closed, state = [0], set(), None
        length = min(size, self.longest)
        while ends[-1] < size:
            begin = ends[-1]
            while length:
                token = ids.get(word[begin : begin + length])
                if token is not None and begin + length not in closed:
                    there = state is None or table.get((state, token))
                    if there is None:
                        if len(table) >= self.most_arcs:
                            table.clear()
                        there = table[state, token] = self.has_arc(state, token, self.steps + 1)
                    if there:
                        break
                length -= 1
            if length:
                path.append(token)
                ends.append(begin + length)
                length = min(size - ends[-1], self.longest)
            else:
                closed.add(ends.pop())
                path.pop()
                length = begin - ends[-1] - 1
            state = path[-1] if path else None
        return path

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; strings of special tokens in it become those tokens."""
        out = []
        for i, part in enumerate(self.specials.split(text) if self.specials else [text]):
            if i % 2:
                out.append(self.special[part])
            else:
                for word in self.words.findall(part):
                    out += self.encode_word(word.encode())
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text that the arc labels of a path spell; bytes that are no UTF-8 become U+FFFD."""
        labels = self.labels
        return b"".join([labels[i] for i in ids.tolist()]).decode("utf-8", "replace")


def compile_tokenizer(path: str) -> TokenAutomaton:
    """Compile the merges of a byte-level BPE tokenizer file (JSON) in their order."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    names = byte_names()
    vocabulary = stored["model"]["vocab"]
    special = {x["content"]: x["id"] for x in stored["added_tokens"]}
    labels = {i: bytes(names[c] for c in name) for name, i in vocabulary.items() if name not in special}
    automaton = TokenAutomaton(labels, special)
    for merge in stored["model"]["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        automaton.add_merge(vocabulary[left], vocabulary[right], vocabulary[left + right])
    automaton.labels = labels | {i: content.encode() for content, i in special.items()}
    return automaton
