"""Operators that read each text on its own: token counts, packing, benchmark
passages and licences."""

import os
import re
import textwrap
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reportlake.llm import decontamination, licenses, packing, tokens

# Made-up texts with odd characters for the tests.
TEXTS = [
    None, "", " ", "Hello, world! It's 2024 and we'll see.", "a" * 5000, "x   y\x1cz\x85w", "ΟΔΟΣ ΣΑΣ Σ", "İstanbul ǅ ß ﬁ",
    "<|endoftext|>start<|startoftext|>mid <|endoftext|>", "日本語のテキスト 한국어 ١٢٣ Ⅷ ½", "é ẛ̣ ño", "tabs\t\tand\n\nlines\r\n",
    "🙂🙂 emoji 👩‍👩‍👧 ok", "ab" * 300 + " aaa aaaa aaaaa", "word " * 4000, "!!!???...---___", "\x00null\x00byte",
]


def library_tokenizer(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def docs(spark, sf001):
    odd = spark.createDataFrame([(10_000_000 + i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    # A repeated row, and columns named like results.
    odd = odd.unionByName(odd.where("doc_id = 10000003"))
    real = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    return odd.unionByName(real).withColumns({"n_tokens": F.lit("x"), "start": F.lit(None).cast("int"), "id": F.lit(1)}).cache()


def test_token_counts_equal_the_library(spark, docs):
    library = library_tokenizer("word_bpe_49k.json")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = docs.select("text", tokens.token_count(spark, F.col("text"), path).alias("n")).collect()
    expected = [len(e.ids) for e in library.encode_batch([r["text"] or "" for r in rows], add_special_tokens=False)]
    assert [r["n"] for r in rows] == expected


def test_single_characters_count_like_the_library():
    counter = tokens.TokenCounter(tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    # Letters from U+323B0 on are newer than the library's tables.
    texts = [f"a{chr(c)}b{chr(c)}" for c in range(0x323B0) if not 0xD800 <= c < 0xE000]
    library = library_tokenizer("word_bpe_49k.json")
    expected = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    wrong = [t for t, n, e in zip(texts, counter.count(texts), expected) if n != e]
    assert wrong == []


def test_packed_pieces_hold_every_token_once(docs):
    library = library_tokenizer("byte_bpe_50k.json")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    single = docs.dropDuplicates(["doc_id"])
    pieces = packing.pack_documents(single, ranks).collect()
    texts = {r["doc_id"]: r["text"] for r in single.select("doc_id", "text").collect()}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    assert by_doc.keys() == texts.keys()
    for doc, own in by_doc.items():
        own.sort(key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["token_ids"] for p in own), "<u4").tolist()
        assert ids == library.encode(texts[doc] or "", add_special_tokens=False).ids + [0]
        assert [p["start"] for p in own] == np.cumsum([0, *[p["length"] for p in own]])[:-1].tolist()
        assert {p["doc_tokens"] for p in own} == {len(ids)}
    padding = 0
    for own in by_sequence.values():
        own.sort(key=lambda p: p["offset"])
        ends = np.cumsum([p["length"] for p in own])
        assert [p["offset"] for p in own] == [0, *ends[:-1].tolist()]
        assert ends[-1] <= 1024
        padding += 1024 - int(ends[-1])
    assert padding < 0.02 * 1024 * len(by_sequence)


def test_repeated_ids_are_packed_each_on_their_own(docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    twice = packing.pack_documents(docs.where("doc_id = 10000003"), ranks)
    assert twice.count() % 2 == 0 and twice.where("start = 0").count() == 2
    assert packing.pack_documents(docs.limit(0), ranks).count() == 0


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [(m[0], m.start(), m.end()) for m in re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)]


def brute_force_hits(text, items, window):
    words = words_of(text)
    hit, found = set(), set()
    for item, item_text in items:
        own = [w for w, _, _ in words_of(item_text)]
        n = min(window, len(own))
        grams = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if own else set()
        for i in range(len(words) - n + 1):
            if tuple(w for w, _, _ in words[i : i + n]) in grams:
                hit.update(range(i, i + n))
                found.add(str(item))
    return len(words), hit, sorted(found), words


@pytest.mark.parametrize("block_bytes", [8_000_000, 100])
def test_benchmark_hits_equal_brute_force(spark, block_bytes):
    # Made-up benchmark items and documents over few words, so that passages recur.
    rng = np.random.default_rng(1)
    vocabulary = ["The", "cat", "sät", "on", "MAT", "7", "日本", "été"]

    def text(n, gap=" "):
        return gap.join(rng.choice(vocabulary, n))

    items = [(i, text(int(n))) for i, n in enumerate([1, 3, 4, 5, 9, 12, 4, 30])] + [(90, None), (91, "..."), (1, "extra row of one item")]
    rows = [(i, text(int(n), gap)) for i, (n, gap) in enumerate([(3, " "), (50, ", "), (200, "-\n"), (1, ""), (80, "  ")])]
    rows += [(7, None), (8, ""), (9, "--- !"), (10, f"«{items[5][1].upper()}»"), (10, "x" * 100_000)]
    bench = spark.createDataFrame(items, "item_id int, text string")
    frame = spark.createDataFrame(rows, "doc_id int, text string")
    got = frame.select("text", decontamination.benchmark_hits(bench, F.col("text"), window=4, block_bytes=block_bytes).alias("h"))
    for r in got.collect():
        n, hit, found, words = brute_force_hits(r["text"], items, 4)
        assert (r["h"]["n_words"], r["h"]["n_hit"], r["h"]["items"]) == (n, len(hit), found)
        inside = {i for i, (_, a, b) in enumerate(words) for s in r["h"]["spans"] if s["start"] <= a and b <= s["end"]}
        assert inside == hit
    nothing = frame.select(decontamination.benchmark_hits(bench.limit(0), F.col("text")).alias("h"))
    assert nothing.where("h.n_hit > 0").isEmpty()


def test_licences_match_in_canonical_form(spark):
    mit = licenses.KNOWN_TEXTS["MIT"][-1]
    # Made-up documents for the test.
    rows = [
        (1, "Some text.\n  released under THE mit licence \nmore"),
        (2, "Copyright (c) 2020 A. Person\n\n" + mit.replace(" ", "  ").upper()),
        (3, "Released under the MIT License, they say."), (4, None), (5, ""), (6, "©"),
        (7, "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0.\nLicensed under CC BY-NC 4.0."),
        (7, "x"), (None, "Released under the MIT License."),
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("licenses", F.lit(0))
    found = licenses.scan_licenses(docs, licenses.known_licenses(spark)).collect()
    assert len(found) == len(rows)
    got = {r["doc_id"]: (r["licenses"], r["n_notices"], r["whole_text"]) for r in found}
    assert got == {
        1: (["MIT"], 1, None), 2: (["MIT"], 0, "MIT"), 3: ([], 0, None), 4: ([], 0, None), 5: ([], 0, None),
        6: ([], 0, None), 7: (["Apache-2.0", "CC-BY-NC-4.0"], 3, None), None: ([], 0, None),
    }


def test_licence_files_match_as_a_whole(spark):
    mit = licenses.KNOWN_TEXTS["MIT"][-1]
    stored = {p.stem: p.read_text(encoding="utf-8") for p in licenses.TEXTS_FOLDER.glob("*.txt")}
    apache = stored["Apache-2.0"]
    bsd = stored["BSD-3-Clause"].split("\n\n", 1)[1]
    # Made-up owners above real licence texts.
    files = [
        ("MIT", f"MIT License\n\nCopyright (c) 2020 A. Person\n\n{mit}\n"),
        ("MIT", f"The MIT License (MIT)\n\nCopyright (c) 2020 A. Person\n\n{mit}\n"),
        ("BSD-3-Clause", f"Copyright (c) 2020, A. Person\nAll rights reserved.\n\n{bsd}"),
        ("Apache-2.0", apache[: apache.index("APPENDIX")]), ("Apache-2.0", apache.split("\n\n", 1)[1]),
        *stored.items(),
    ]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(files)], "doc_id int, text string")
    found = licenses.scan_licenses(docs, licenses.known_licenses(spark)).collect()
    assert {r["doc_id"]: r["whole_text"] for r in found} == {i: name for i, (name, _) in enumerate(files)}
    reserved = spark.createDataFrame([(1, "Some text.\nAll rights reserved.\nMore.")], "doc_id int, text string")
    assert licenses.scan_licenses(reserved, licenses.known_licenses(spark)).first()["n_notices"] == 1


def test_licences_match_whatever_their_line_breaks(spark):
    """Every built-in text wrapped anew, below a made-up copyright notice."""
    rows = []
    for name, text in licenses.whole_texts():
        for width in (40, 72, 79, 100, 1000):
            paragraphs = [textwrap.fill(" ".join(p.split()), width) for p in text.strip().split("\n\n")]
            rows.append((len(rows), "Copyright (c) 2021, Jane Doe <jane@example.org>\n\n" + "\n\n".join(paragraphs), name))
    docs = spark.createDataFrame(rows, "doc_id long, text string, name string").repartition(8)
    found = licenses.scan_licenses(docs, licenses.known_licenses(spark)).join(docs.select("doc_id", "name"), "doc_id")
    assert [r["doc_id"] for r in found.where("NOT whole_text <=> name").collect()] == []
