"""Phrases against plain counts of every run of words."""

import random
import re
from collections import Counter

import pytest

from reportlake.llm import collocations


def expected(rows, least, top):
    """Every phrase of up to five words counted, then scored by the definition."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    frequent = {p: n for p, n in counts.items() if n >= least and len(p) > 2}
    inside = set()
    for (lang, *words), n in frequent.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                part = (lang, *words[i : i + size])
                if n >= counts[part]:
                    inside.add(part)
    by_lang = {}
    for (lang, *words), a in frequent.items():
        if (lang, *words) not in inside:
            cuts = []
            for k in range(1, len(words)):
                left, right = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
                cuts.append((1000 * a * totals[lang] // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            by_lang.setdefault(lang, []).append((" ".join(words), a, left, right, totals[lang], score))
    out = []
    for lang, found in by_lang.items():
        found.sort(key=lambda f: (-f[5], -f[1], f[0].encode()))
        out += [(lang, i + 1, *f) for i, f in enumerate(found[:top])]
    return sorted(out)


def made_up_rows(seed, n=300):
    rng = random.Random(seed)
    words = ["the", "The", "of", "Ñandú", "ñandú", "é", "right", "whale", "x\x85y", "\x00", "b\x1cc", "a" * 40, "日本"]
    marks = [" ", "  ", "\t", ". ", "\n", "\x0c", ",", " ! "]
    weights = [20, 3, 2, 1, 1, 1, 1, 1]
    rows = []
    for _ in range(n):
        text = "".join(rng.choice(words) + rng.choices(marks, weights)[0] for _ in range(rng.randrange(60)))
        if rng.random() < 0.4:
            text += "south atlantic right whale calf" + rng.choice([" ", ".", " seen"])
        rows.append((rng.choice(["en", "en", "en", "fr", None, "und"]), rng.choice([text, text, text, text, None, ""])))
    return rows


@pytest.mark.parametrize("seed, block, share", [(1, 8_000_000, 1000), (2, 500, 10)])
def test_phrases(spark, monkeypatch, seed, block, share):
    rows = made_up_rows(seed)
    # Many blocks and split stripes as well as one of each.
    monkeypatch.setattr(collocations, "BLOCK_BYTES", block)
    monkeypatch.setattr(collocations, "COMMON_SHARE", share)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string").repartition(5)
    got = sorted(tuple(r) for r in collocations.mine_phrases(docs, least=10, top=40).collect())
    assert got == expected(rows, 10, 40) and len(got) > 60


def test_products_beyond_a_long(spark):
    rows = [("en", "a", 4 * 10**12), ("en", "b", 3 * 10**12), ("en", "a b", 2 * 10**12 + 1)]
    counts = spark.createDataFrame(rows, "lang string, phrase string, n long")
    totals = spark.createDataFrame([("en", 9 * 10**13)], "lang string, n long")
    row = collocations.score_phrases(counts, totals).first()
    assert row["score"] == 1000 * (2 * 10**12 + 1) * 9 * 10**13 // (12 * 10**24)


def test_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.mine_phrases(docs).collect() == []
    one = spark.createDataFrame([(None, "only one text"), ("en", None)], "lang string, text string")
    assert collocations.mine_phrases(one).collect() == []
