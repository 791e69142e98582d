"""The digest columns of the corpus jobs against plain Python."""

import hashlib
import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from reportlake.llm import jobs

# Made up for the test: a passage in two texts, a question of the benchmark, odd and long texts.
PASSAGE = " ".join(f"word{i} Über" for i in range(40))
QUESTION = "What is the name of the river that crosses the old town?"
TEXTS = {
    1: f"One. {PASSAGE} End.", 2: f"Two! {PASSAGE}", 3: None, 4: "", 5: f"It asks: {QUESTION.upper()} Nobody knows.",
    6: "short", 7: "many words " * 3000, 8: "naïve 漢字 🙂\n\ttabs", 9: "short",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    rows = [(i, "web" if i % 2 else "books", text) for i, text in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{path}/documents.parquet")
    items = [("q1", QUESTION), ("q2", "short"), ("q3", None), ("q4", "nothing like this stands anywhere")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def _ids(name, text):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)).encode(text or "", add_special_tokens=False).ids


def test_checksums_of_packed_pieces(spark, folder):
    pieces = defaultdict(list)
    for r in jobs.pack_sequences(spark, folder).collect():
        pieces[r["doc_id"]].append(r)
    assert pieces.keys() == TEXTS.keys()
    for i, text in TEXTS.items():
        ids, at = [*_ids("byte_bpe_50k.json", text), 0], 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            part = ids[at : at + r["length"]]
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            assert r["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
            at += r["length"]
        assert at == len(ids)


def test_token_counts_and_limit(spark, folder):
    got = {r["doc_id"]: tuple(r)[1:] for r in jobs.count_tokens(spark, folder).collect()}
    n = {i: len(_ids("word_bpe_49k.json", text)) for i, text in TEXTS.items()}
    assert got == {i: (len((text or "").encode()), n[i], n[i] > 2048) for i, text in TEXTS.items()}
    assert any(over for _, _, over in got.values())


def test_sizes_and_slots_of_shards(spark, folder):
    rows = jobs.shard_documents(spark, folder).collect()
    texts = {i: (text or "").encode() for i, text in TEXTS.items()}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())


def test_digests_of_benchmark_items(spark, folder):
    got = {r["doc_id"]: r for r in jobs.find_benchmark_leaks(spark, folder).collect()}
    items = {i: {5: "q1", 6: "q2", 9: "q2"}.get(i, "") for i in TEXTS}
    for i, text in TEXTS.items():
        n_hit = {5: 12, 6: 1, 9: 1}.get(i, 0)
        assert got[i]["n_words"] == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()))
        assert (got[i]["n_hit"], got[i]["n_items"], got[i]["contaminated"]) == (n_hit, bool(n_hit), n_hit > 0)
        assert got[i]["items_sha256"] == hashlib.sha256(items[i].encode()).hexdigest()


def test_digests_of_what_is_kept(spark, folder):
    texts = {i: (text or "").encode() for i, text in TEXTS.items()}
    seen = Counter(t[k : k + 200] for t in texts.values() for k in range(len(t) - 199))
    for r in jobs.cut_repeated_passages(spark, folder).collect():
        text = texts[r["doc_id"]]
        gone = bytearray(len(text))
        for k in range(len(text) - 199):
            if seen[text[k : k + 200]] > 1:
                gone[k : k + 200] = b"\x01" * 200
        kept = bytes(b for b, cut in zip(text, gone) if not cut)
        assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == (len(text), sum(gone), len(re.findall(b"\x01+", gone)))
        assert r["kept_sha256"] == hashlib.sha256(kept).hexdigest()
