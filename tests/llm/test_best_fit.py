"""Whole documents packed into sequences, against the tokenizer library."""

import os
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reportlake.llm import best_fit, jobs

# Made-up texts for the test.
TEXTS = [None, "", " ", "one two three", "<|endoftext|>x", "日本語 ½ ñ", "word " * 30_000, "a b c d e f " * 900]


def test_pieces_hold_every_token_once_in_whole_documents(spark, tmp_path):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(100 + i, "some words " * (i * 37 % 1000)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"piece": F.lit("x"), "id": F.lit(0)})
    docs.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in rows}

    documents, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.pack_whole_documents(spark, str(tmp_path)).collect():
        piece = np.array(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]], dtype="<u4")
        assert r["ids_crc32"] == zlib.crc32(piece.tobytes())
        documents[r["doc_id"]].append((r["piece"], r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert documents.keys() == ids.keys()
    for i, pieces in documents.items():
        pieces.sort()
        assert [p[0] for p in pieces] == list(range(len(pieces)))
        assert [p[1] for p in pieces] == [sum(q[2] for q in pieces[:k]) for k in range(len(pieces))]
        assert sum(p[2] for p in pieces) == len(ids[i]) and all(p[2] == 2048 for p in pieces[1:])
    for places in sequences.values():
        places.sort()
        assert [p[0] for p in places] == [sum(q[1] for q in places[:k]) for k in range(len(places))]
        assert sum(p[1] for p in places) <= 2048
    assert len(sequences) <= sum(map(len, ids.values())) / 2048 * 1.02 + 1


def test_place_keeps_the_squares_lowest():
    for seed in range(20):
        lengths = np.random.default_rng(seed).integers(1, 21, 200).tolist()
        packer, rooms = best_fit.OpenSequences(20, 0), {}
        for length in lengths:
            def squares(sequence):
                after = [room - length * (s == sequence) for s, room in rooms.items()]
                return sum(after.count(g) ** 2 for g in set(after) - {0})

            fitting = [s for s, room in rooms.items() if room >= length]
            lowest = min(map(squares, fitting), default=None)
            expected = {s for s in fitting if squares(s) == lowest} or {len(rooms)}
            sequence, offset = packer.place(length)
            assert sequence in expected and offset == 20 - rooms.setdefault(sequence, 20)
            rooms[sequence] -= length


def test_no_documents(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert best_fit.pack_documents(spark.createDataFrame([], "doc_id string, text string"), ranks).collect() == []
    odd = spark.createDataFrame([(None, "x"), ("a", "x"), ("a", "x")], "doc_id string, text string")
    assert [(r["doc_id"], r["length"]) for r in best_fit.pack_documents(odd.coalesce(1), ranks).collect()] == [(None, 2), ("a", 2), ("a", 2)]
