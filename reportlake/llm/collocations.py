"""Phrases whose words occur together far more often than apart.

The counts lie in stripes: each word keys a counter of the next words, and of the
runs of words, that follow it. Tasks count blocks of text into stripes, which are
merged element by element. Merged stripes hold the phrases and the counts of their
parts, and the most frequent extension of a phrase, which tells whether it only ever
occurs within a longer one.

A phrase is frequent only if all its parts are. So words are counted first, then
pairs of frequent words, then longer runs of frequent pairs. Tasks know the frequent
parts from a bitmap of fixed size. Hash collisions let a few more phrases through
to the exact counts and lose none.

Odd rows: a NULL text has no words, a NULL language is ``und``. Rows that repeat count
each time, other columns are ignored, and an empty table gives no phrases.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reportlake.llm.storage import stored

UNKNOWN_LANG = "und"
MAX_WORDS = 5
# Phrases end at these characters and words at white space; case is ignored.
PHRASE_ENDS = b".,;:!?\n\x0b\x0c\r"
NORMAL = bytes.maketrans(
    bytes(range(65, 91)) + PHRASE_ENDS + b"\t", bytes(range(97, 123)) + b"\n" * len(PHRASE_ENDS) + b" "
)
BLOCK_BYTES = 8_000_000
# The bitmap of frequent phrases takes 2^27 bits, 16 MB, however many there are.
BITMAP_BITS = 27
# At most 1000 words make up a thousandth of the text each. Their stripes are split
# into 2^5 parts.
COMMON_SHARE = 1000
PART_BITS = 5
MIX = np.uint64(0x9E3779B97F4A7C15)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The words of many texts at a time, by language. A line break stands
    between phrases."""
    waiting: dict[str, list[bytes]] = {}
    size: Counter = Counter()

    def words(lang: str) -> tuple[str, list[bytes]]:
        text = b"\n".join(waiting.pop(lang)).translate(NORMAL).replace(b"\n", b" \n ")
        del size[lang]
        return lang, list(filter(None, text.split(b" ")))

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            text = text.as_py()
            if text:
                waiting.setdefault(lang, []).append(text.encode())
                size[lang] += len(waiting[lang][-1])
                if size[lang] >= BLOCK_BYTES:
                    yield words(lang)
    for lang in list(waiting):
        yield words(lang)


def _word_hashes(lang: str, words: list[bytes]) -> np.ndarray:
    seed = xxhash.xxh64_intdigest(lang.encode())
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))


def _bitmap_place(first: np.ndarray, second: np.ndarray | None = None) -> np.ndarray:
    """Where a word, or a pair of words, stands in the bitmap."""
    mixed = first * MIX
    if second is not None:
        mixed = ((mixed ^ (mixed >> np.uint64(29))) + second) * MIX
    return (mixed >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """(``lang``, ``phrase``, ``n``) for every word. The empty phrase holds the
    number of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _blocks(batches):
            counts = Counter(words)
            counts.pop(b"\n", None)
            counts[b""] = counts.total()
            phrases = pa.array(list(counts), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(counts)), phrases, pa.array(list(counts.values()), pa.int64())],
                names=["lang", "phrase", "n"],
            )

    return docs.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _frequent_bitmap(phrases: DataFrame) -> np.ndarray:
    """The bitmap of phrases of one word, or of two."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.empty(batch.num_rows, np.int64)
            for i, (lang, phrase) in enumerate(zip(*(c.to_pylist() for c in batch.columns))):
                hashes = _word_hashes(lang, phrase.encode().split(b" "))
                place[i] = _bitmap_place(*hashes[:, None])[0]
            yield pa.RecordBatch.from_arrays([pa.array(place + 1)], names=["place"])

    parts = (
        phrases.select("lang", "phrase")
        .mapInArrow(places, "place long")
        .groupBy(F.bitmap_bucket_number("place").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
        .collect()
    )
    bitmap = np.zeros(1 << BITMAP_BITS - 3, np.uint8)
    for part in parts:
        bits = np.frombuffer(part["bits"], np.uint8)
        start = (part["bucket"] - 1) * len(bits)
        bitmap[start : start + len(bits)] = bits
    return bitmap


def count_phrases(docs: DataFrame, frequent: DataFrame, common: set[tuple[str, str]], sizes: range, least: int) -> DataFrame:
    """(``lang``, ``phrase``, ``n``) for the phrases of ``sizes`` words that occur at
    least ``least`` times. ``frequent`` holds the words or pairs that they may consist of,
    ``common`` the words whose stripes are split."""
    pairs = sizes[0] > 2
    bitmap = docs.sparkSession.sparkContext.broadcast(_frequent_bitmap(frequent))

    def is_frequent(place: np.ndarray) -> np.ndarray:
        return (bitmap.value[place >> 3] >> (place & 7) & 1).astype(bool)

    def stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _blocks(batches):
            known = list(dict.fromkeys([b"\n", *words]))
            number = dict(zip(known, range(len(known))))
            code = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
            del words, number
            hashes = _word_hashes(lang, known)
            # Whether a word and the next may stand together in a phrase.
            together = (code[:-1] != 0) & (code[1:] != 0)
            if pairs:
                at = np.flatnonzero(together)
                together[at] = is_frequent(_bitmap_place(hashes[code[at]], hashes[code[at + 1]]))
            else:
                alone = is_frequent(_bitmap_place(hashes))
                together &= alone[code[:-1]] & alone[code[1:]]
            is_common = np.fromiter(((lang, w.decode()) in common for w in known), bool, len(known))

            # Phrases grow by one word at a time, and ``run`` numbers the different ones.
            at, run, mixed = np.arange(len(code)), code, np.zeros(len(code), np.uint64)
            places, counts, parts, tails = [], [], [], []
            for size in range(2, sizes[-1] + 1):
                keep = at + size - 1 < len(code)
                keep[keep] = together[at[keep] + size - 2]
                at, run, mixed = at[keep], run[keep], mixed[keep]
                after = code[at + size - 1]
                mixed = (mixed ^ hashes[after]) * MIX
                _, first, run, n = np.unique(run * len(known) + after, return_index=True, return_inverse=True, return_counts=True)
                if size in sizes:
                    places.append(at[first])
                    counts.append(n)
                    parts.append(mixed[first] >> np.uint64(64 - PART_BITS))
                    follows = code[at[first][:, None] + np.arange(1, size)].tolist()
                    tails += [b" ".join([known[i] for i in words]) for words in follows]
            head = code[np.concatenate(places)]
            if not len(head):
                continue
            stripe = (head << PART_BITS) + np.where(is_common[head], np.concatenate(parts).astype(np.int64), 0)
            order = np.argsort(stripe, kind="stable")
            starts = np.flatnonzero(np.diff(stripe[order], prepend=-1)).tolist()
            ends, tails = [*starts[1:], len(order)], [tails[i] for i in order.tolist()]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * len(starts)),
                    pa.array([known[i] for i in head[order[starts]]], pa.binary()).cast(pa.string()),
                    pa.array(stripe[order[starts]] % (1 << PART_BITS), pa.int32()),
                    pa.array([b"\n".join(tails[a:b]) for a, b in zip(starts, ends)], pa.binary()).cast(pa.string()),
                    pa.ListArray.from_arrays(pa.array([*starts, len(order)], pa.int32()), pa.array(np.concatenate(counts)[order], pa.int32())),
                ],
                names=["lang", "head", "part", "tails", "n"],
            )

    counted = docs.mapInArrow(stripes, "lang string, head string, part int, tails string, n array<int>")
    # Merging needs no second exchange: the entries of a stripe are already together.
    return (
        counted.repartition("lang", "head", "part")
        .select("lang", "head", "part", F.inline(F.arrays_zip(F.split("tails", "\n").alias("tail"), F.col("n"))))
        .groupBy("lang", "head", "part", "tail")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= least)
        .select("lang", F.concat_ws(" ", "head", "tail").alias("phrase"), "n")
    )


def _part(words: str, start: int | str, length: int | str) -> F.Column:
    return F.expr(f"array_join(slice({words}, {start}, {length}), ' ')")


def score_phrases(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases of two words and more with ``a``, their count, and of the cut in two
    parts that scores lowest, ``l`` and ``r``, the counts of the parts, and ``score``.

    A phrase that a longer one contains as often as it occurs is left out. It is enough
    to look at phrases one word longer, as no phrase between two of equal count
    has another count.
    """
    phrases = counts.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
    inner = phrases.where("size > 2").select(
        "lang", F.col("n").alias("longer"),
        F.explode(F.array(_part("words", 1, "size - 1"), _part("words", 2, "size - 1"))).alias("phrase"),
    )
    longest = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = phrases.where("size > 1").join(longest, ["lang", "phrase"], "left").where("longer IS NULL OR longer < n")
    cuts = kept.select(
        "lang", "phrase", F.col("n").alias("a"), "words", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("cut")
    ).select("lang", "phrase", "a", "cut", _part("words", 1, "cut").alias("left"), _part("words", "cut + 1", "size - cut").alias("right"))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    # Products of counts may exceed a long.
    a, n, l, r = (F.col(c).cast("decimal(19,0)") for c in ("a", "n", "l", "r"))
    scored = (
        cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang")
        .withColumns({"above": F.lit(1000).cast("decimal(4,0)") * a * n, "below": l * r})
        .withColumn("score", F.expr("above div below"))
    )
    lowest = F.min(F.struct("score", "cut", "l", "r")).alias("lowest")
    return scored.groupBy("lang", "phrase", "a", "n").agg(lowest).select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")


def mine_phrases(docs: DataFrame, least: int = 100, top: int = 2000, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of two to five words of every language by score: the
    count of a phrase against the counts of its parts, times 1000 and the number of words.

    Only phrases that occur at least ``least`` times count. Equal scores are ordered by
    count, then by the bytes of the phrase.
    """
    docs = docs.select(
        F.coalesce(docs[lang_col].cast("string"), F.lit(UNKNOWN_LANG)).alias("lang"), docs[text_col].cast("string").alias("text")
    )
    words = stored(count_words(docs).where(f"n >= {least} OR phrase = ''"), "words")
    totals = stored(words.where("phrase = ''").select("lang", "n").coalesce(1), "totals")
    words = words.where("phrase != ''")
    all_words = totals.agg(F.sum("n")).first()[0] or 0
    common = {(r["lang"], r["phrase"]) for r in words.where(F.col("n") * COMMON_SHARE >= all_words).collect()}
    pairs = stored(count_phrases(docs, words, common, range(2, 3), least), "pairs")
    longer = stored(count_phrases(docs, pairs, common, range(3, MAX_WORDS + 1), least), "phrases")
    scored = score_phrases(words.unionByName(pairs).unionByName(longer), totals)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
    )
