"""The manifest against one that plain Python builds."""

import hashlib
import zlib

import pytest

from reportlake.llm import jobs

COLUMNS = "doc_id long, source string, lang string, n_chars int, text string, tree string, path int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grow(digests):
    """The root over ``digests``, and for each of them its steps to the root."""
    paths, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        runs = [digests[i : i + 8] for i in range(0, len(digests), 8)]
        for path, i in zip(paths, at):
            path.append(("".join(runs[i // 8][: i % 8]), "".join(runs[i // 8][i % 8 + 1 :])))
        digests, at = [sha("".join(run)) for run in runs], [i // 8 for i in at]
    return (digests or [None])[0], paths


def expected(rows):
    groups = {}
    for r in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(r[2], []).append(r)
    langs = sorted(groups, key=lambda v: (v is not None, (v or "").encode()))
    grown = {g: grow([leaf(r[:5]) for r in groups[g]]) for g in langs}
    root, tops = grow([grown[g][0] for g in langs])
    out = {}
    for g, top in zip(langs, tops):
        for r, path in zip(groups[g], grown[g][1]):
            text = r[4]
            if text is not None and zlib.crc32(str(r[0]).encode()) % 3 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            steps, folded = path + top, leaf([*r[:4], text])
            for before, after in steps:
                folded = sha(before + folded + after)
            out[r[0]] = leaf(r[:5]), grown[g][0], root, sha("".join(b + a for b, a in steps)), folded, folded == root
    return out


@pytest.mark.parametrize("n", [0, 1, 8, 700])
def test_manifest(spark, tmp_path, n):
    langs = [None, "de", "", "en", "en", "en", "ñ", "-"]
    texts = [None, "", "Ein Text", "all lower case", "ÀÉ Äb", "Z" * 100_000]
    rows = [(i * 7 - 50, None if i % 9 == 0 else "s", langs[i * i % 8], None if i % 5 == 0 else i, texts[i % 6], "x", 1) for i in range(n)]
    if n > 8:
        rows.append((10_000, "s", "alone", 1, "One row of its Group", "x", 1))
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: tuple(r)[1:] for r in jobs.prove_documents(spark, str(tmp_path)).collect()}
    assert got == expected(rows)


def test_repeated_rows_are_leaves_each(spark, tmp_path):
    rows = [(1, "s", "en", 1, "same", "x", 1)] * 20
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.prove_documents(spark, str(tmp_path)).collect()
    assert len(got) == 20 and all(r["root"] == grow([leaf(rows[0][:5])] * 20)[0] and r["verified"] for r in got)
