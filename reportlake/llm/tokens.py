"""Token counts by rank-synchronous array merging.

A byte-pair vocabulary merges, in every word, the neighbouring pair of lowest
rank until no known pair is left. Here the words that a task has not met
before are held together as one ragged array of symbols, and each step merges
the lowest-ranked pair of every word at once. What survives is counted, and
the counts are kept for the words' next occurrences.

Odd rows: a NULL or empty text has no tokens. Rows are counted each on its
own, whatever other columns hold.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
NO_RANK = np.iinfo(np.int64).max
# Words remembered by one task, and characters looked at together.
KEPT_WORDS = 400_000
BLOCK_CHARS = 500_000
# Capital letters whose small forms Unicode added later than Python's tables: final
# sigma counts as a plain one, and two letters of Latin Extended-D.
SMALL_FORMS = str.maketrans({"Σ": "σ", "\ua7cb": "\u0264", "\ua7dc": "\u019b"})


def byte_symbols() -> list[str]:
    """The character by which a vocabulary file writes each byte: itself if it
    is printable, else the next free character from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(free)) for b in range(256)]


def read_vocabulary(path: str) -> dict:
    """What merging needs from a tokenizer file: the symbol of each byte within
    and at the end of a word, the sorted pairs with rank and result, and the
    special strings."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    ids = spec["model"]["vocab"]
    pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
    keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], dtype=np.int64)
    order = np.argsort(keys)
    return {
        "inner": np.array([ids[c] for c in byte_symbols()], dtype=np.int64),
        "last": np.array([ids[c + WORD_END] for c in byte_symbols()], dtype=np.int64),
        "keys": keys[order],
        "ranks": order.astype(np.int64),
        "merged": np.array([ids[a + b] for a, b in pairs], dtype=np.int64),
        "special": [t["content"] for t in spec["added_tokens"]],
    }


def merged_lengths(words: list[bytes], vocabulary: dict) -> np.ndarray:
    """The number of tokens of each word; no word may be empty."""
    keys, ranks = vocabulary["keys"], vocabulary["ranks"]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    raw = np.frombuffer(b"".join(words), np.uint8)
    symbols = vocabulary["inner"][raw]
    ends = np.cumsum(lengths) - 1
    symbols[ends] = vocabulary["last"][raw[ends]]
    word = np.repeat(np.arange(len(words)), lengths)
    counts = np.ones(len(words), np.int64)
    while len(symbols):
        pair = symbols[:-1] << 32 | symbols[1:]
        at = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
        known = (keys[at] == pair) & (word[:-1] == word[1:])
        rank = np.append(np.where(known, ranks[at], NO_RANK), NO_RANK)
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        sizes = np.diff(np.append(starts, len(word)))
        lowest = np.minimum.reduceat(rank, starts)
        counts[word[starts]] = sizes
        chosen = (rank == np.repeat(lowest, sizes)) & (rank != NO_RANK)
        # In a row of overlapping pairs, as in "aaa", every other one merges.
        position = np.arange(len(chosen))
        before = np.append(False, chosen[:-1])
        first = np.maximum.accumulate(np.where(chosen & ~before, position, 0))
        chosen &= (position - first) % 2 == 0
        symbols[chosen] = vocabulary["merged"][rank[chosen]]
        # The right half of a merged pair goes, and so do finished words.
        keep = np.append(True, ~chosen[:-1]) & np.repeat(lowest != NO_RANK, sizes)
        symbols, word = symbols[keep], word[keep]
    return counts


def lower_text(text: str) -> str:
    """Composed and lower-cased one character at a time, so that a sigma at
    the end of a word is like any other."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).translate(SMALL_FORMS).lower()


class TokenCounter:
    """Counts tokens of texts, remembering the words it has met."""

    def __init__(self, vocabulary: dict):
        import regex

        self.vocabulary = vocabulary
        self.find = regex.compile(WORD_PATTERN).findall
        special = "|".join(map(re.escape, vocabulary["special"]))
        self.special = re.compile(special) if special else None
        self.known: dict[str, int] = {}

    def words(self, text: str) -> tuple[int, list[str]]:
        """How many special strings the text holds, and its other words."""
        if self.special is None or not self.special.search(text):
            return 0, self.find(lower_text(text))
        parts = self.special.split(text)
        return len(parts) - 1, [w for part in parts for w in self.find(lower_text(part))]

    def count(self, texts: list[str]) -> list[int]:
        found = [self.words(text) for text in texts]
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        new = list(set().union(*(words for _, words in found)) - self.known.keys())
        if new:
            lengths = merged_lengths([w.encode("utf-8", "replace") for w in new], self.vocabulary)
            self.known.update(zip(new, lengths.tolist()))
        return [n + sum(map(self.known.__getitem__, words)) for n, words in found]


def blocks(texts: pa.Array, size: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``size`` characters."""
    block: list[str] = []
    held = 0
    for text in texts:
        block.append(text.as_py() or "")
        held += len(block[-1])
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of a text column under the vocabulary of
    ``tokenizer_file``; special strings within a text count as one each."""
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(tokenizer_file))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(vocabulary.value)
        for batch in batches:
            yield pa.array(
                [n for block in blocks(batch) for n in counter.count(block)], pa.int64()
            )

    return count(text.cast("string"))
