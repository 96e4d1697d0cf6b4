"""Restore deliberately misspelt words: digits for letters, spaced-out and repeated letters.

What is written is taken as a distorted copy of what was meant. Every written character can
stand for some intended ones at a cost, which gives a lattice of readings. A model of three
characters in a row, learned from the corpus, tells how likely a reading is, and the Viterbi
algorithm finds the best one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters that are written as other characters.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou",
}

#: Costs, as negative logarithms, of writing a letter as another character, of such a character
#: that is no letter after all, of a letter's repetition, and of a word's end in spaced-out text.
LOOKALIKE_COST, SYMBOL_COST, REPEAT_COST, BREAK_COST = 1.0, 5.0, 0.3, 1.5

SYMBOL_BITS = 6
N_SYMBOLS = 1 << SYMBOL_BITS
#: Symbols by first UTF-8 byte: 0 for all but letters, 1 to 26 for a to z, the rest for others.
SYMBOLS = np.array(
    [27 + b % (N_SYMBOLS - 27) if b >= 0xC0 else (b | 32) - 96 if b < 0x80 and chr(b).isalpha() else 0 for b in range(256)], dtype=np.uint32
)

_OTHER = re.escape("".join(LOOKALIKES))
LETTERS = re.compile(r"[^\W\d_]+")
#: Longer runs of letters and lookalikes are keys or addresses, not words.
LONGEST_WORD = 30
#: Three letters or more, each on its own between spaces, or between dots and the like.
SPACED = re.compile(r"(?<!\S)\S \S \S(?: \S)*(?!\S)")
DOTTED = re.compile(r"^\w(?:[.\-_*]\w){2,}$")
THRICE = re.compile(r"([^\W\d_])\1\1")
MIXED = re.compile(rf"[^\W\d_][{_OTHER}]|[{_OTHER}][^\W\d_]")


@dataclass
class Speller:
    """``cost`` has the negative logarithm of the third symbol's probability after two others."""

    cost: list

    def __post_init__(self) -> None:
        self.known: dict[str, str] = {}

    def decode(self, written: str) -> str:
        """The likeliest reading of ``written``, in lower case with single spaces."""
        written, cost = written.lower(), self.cost
        # A state is the last two symbols and the last letter; its value is the cost and the letters so far.
        ends: dict[tuple, tuple] = {(0, 0, " "): (0.0, None)}
        for i, char in enumerate(written):
            letter = char.isalpha()
            emphasis = letter and i > 0 and written[i - 1] == char and char * 3 in written[max(0, i - 2) : i + 3]
            step: dict[tuple, tuple] = {}
            for state, (total, trail) in ends.items():
                a, b, last = state
                for reading, c, extra in ((char, _symbol(char), 0.0),) if letter else _readings(char, last == " "):
                    to, sum_ = (b, c, reading), total + extra + cost[a][b][c]
                    if to not in step or sum_ < step[to][0]:
                        step[to] = (sum_, (reading, trail))
                silent = REPEAT_COST if emphasis and last == char else None if letter else _silence(char, last == " ")
                if silent is not None and (state not in step or total + silent < step[state][0]):
                    step[state] = (total + silent, trail)
            ends = step
        _, trail = min(((total + cost[a][b][0], trail) for (a, b, _), (total, trail) in ends.items()), key=lambda end: end[0])
        letters = []
        while trail:
            letters.append(trail[0])
            trail = trail[1]
        return " ".join("".join(reversed(letters)).split())

    def words(self, text: str) -> set[str]:
        """The different words of ``text`` in lower case; misspelt ones as written and restored."""
        found: set[str] = set()
        for match in SPACED.finditer(text):
            found.update(self.decode(match.group()).split())
        tokens = set(text.lower().split())
        if len(self.known) >= 500_000:
            self.known.clear()
        for token in tokens.difference(self.known):
            self.known[token] = self._restored(token)
        found.update(map(self.known.__getitem__, tokens))
        for several in [words for words in found if " " in words]:
            found.remove(several)
            found.update(several.split())
        found.discard("")
        return found

    def _restored(self, token: str) -> str:
        """The words of a token, as written and as restored, between spaces."""
        core = token.strip("!?.,;:\"'()")
        if core.isalpha():
            odd, words = THRICE.search(core), core
        else:
            core = core.rstrip("$")
            odd, words = MIXED.search(core) or DOTTED.search(core) or THRICE.search(core), " ".join(LETTERS.findall(core))
        return f"{words} {self.decode(core)}" if odd and len(core) <= LONGEST_WORD else words


@cache
def _symbol(letter: str) -> int:
    return int(SYMBOLS[letter.encode("utf-8", "replace")[0]])


@cache
def _readings(char: str, at_start: bool) -> tuple[tuple[str, int, float], ...]:
    """Letters that ``char``, itself no letter, may stand for, or a word's end: each with symbol and cost."""
    letters = LOOKALIKES.get(char, "")
    end = () if at_start else ((" ", 0, SYMBOL_COST if letters else BREAK_COST),)
    return *((letter, _symbol(letter), LOOKALIKE_COST) for letter in letters), *end


@cache
def _silence(char: str, at_start: bool) -> float | None:
    """The cost of ``char``, itself no letter, standing for nothing at all; None if it can't."""
    if char in LOOKALIKES and char != "*":
        return None
    return 0.0 if at_start or char in " .-_*" else None


def learn_spelling(docs: DataFrame) -> Speller:
    """Learn which letters follow each other from every ``text`` of ``docs``; null texts are left out.

    The result is a table of one size, whatever the corpus.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(N_SYMBOLS**3, dtype=np.int64)
        for batch in batches:
            total += letter_counts(b"  ".join([b"", *batch["text"], b""]))
        used = np.flatnonzero(total)
        yield pd.DataFrame({"row": used, "n": total[used]})

    texts = docs.filter(F.col("text").isNotNull()).select(F.col("text").cast("binary").alias("text"))
    # At most one row per three symbols.
    table = texts.mapInPandas(count, "row long, n long").groupBy("row").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(N_SYMBOLS**3)
    n[table["row"]] = table["n"]
    return Speller(letter_costs(n.reshape(N_SYMBOLS, N_SYMBOLS, N_SYMBOLS)))


def letter_counts(text: bytes) -> np.ndarray:
    """How often each three symbols follow each other."""
    data = np.frombuffer(text, dtype=np.uint8)
    s = SYMBOLS[data[(data & 0xC0) != 0x80]]
    return np.bincount((s[:-2] << 2 * SYMBOL_BITS) | (s[1:-1] << SYMBOL_BITS) | s[2:], minlength=N_SYMBOLS**3)


def letter_costs(n: np.ndarray) -> list:
    """Negative logarithms of the third symbol's share, where rare pairs lean on single symbols."""
    one = n.sum(axis=(0, 1)) + 1.0
    two = n.sum(axis=0) + 20 * one / one.sum()
    three = n + 20 * two / two.sum(axis=1, keepdims=True)
    return (-np.log(three / three.sum(axis=2, keepdims=True))).tolist()
