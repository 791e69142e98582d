"""Operators that compare rows: near-duplicates, repeated passages, nearest
vectors, shards, archives and toxicity."""

import base64
import hashlib
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from reportlake.llm import jobs, repeats, sharding, simhash, toxicity, vectors, warc


def components(ids, linked):
    """The smallest member of each id's component, by brute force."""
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in linked:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def plain_fingerprint(text):
    words = bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode()).split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark, sf001):
    real = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    rows = real + [(-5, None), (-4, ""), (-3, " \t\n"), (-2, "one"), (-1, "ONE"), (5000, "two words"), (5001, "x " * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"fingerprint": F.lit(1), "root": F.lit(2)})
    got = simhash.near_duplicate_components(docs).collect()
    prints = {i: plain_fingerprint(t) for i, t in rows}
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in got} == prints
    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], np.uint64)
    near = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values[None, :]) <= 2, 1))
    assert {r["doc_id"]: r["component_id"] for r in got} == components(ids, [(ids[a], ids[b]) for a, b in near])
    assert simhash.near_duplicate_components(docs.limit(0)).count() == 0


@pytest.mark.parametrize("distance", [1, 2, 4])
def test_index_links_equal_all_pairs(distance, monkeypatch):
    # One dense family in which most differ by a few bits, and scattered values.
    monkeypatch.setattr(simhash, "BLOCK_COMPARISONS", 5000)
    rng = np.random.default_rng(distance)
    flips = [int(sum(1 << int(k) for k in rng.choice(24, rng.integers(0, 6), replace=False))) for _ in range(600)]
    values = np.unique(np.array([0xABCDEF << 40 ^ f for f in flips] + rng.integers(0, 2**63, 50).tolist(), np.uint64))
    group = np.sort(rng.integers(0, 3, len(values)))
    group = np.unique(group, return_inverse=True)[1]
    u, v = simhash.component_links(values, group, distance)
    near = np.argwhere(
        np.triu((np.bitwise_count(values[:, None] ^ values[None, :]) <= distance) & (group[:, None] == group), 1)
    )
    every = values.tolist()
    assert components(every, zip(u.tolist(), v.tolist())) == components(every, [(every[a], every[b]) for a, b in near])
    assert len(u) < len(values)


def brute_force_cut(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        runs = int(np.sum(gone[1:] > gone[:-1]) + gone[0]) if len(d) else 0
        out.append((bytes(b for b, g in zip(d, gone) if not g), len(d), int(gone.sum()), runs))
    return out


def brute_force_keep_first(texts, length):
    """The kept bytes of texts in order, where the first copy of a passage stays.
    Every byte cut is followed to its place in the first copy until one is kept."""
    data = [(t or "").encode() for t in texts]
    first, out, came_from = {}, [], {}
    for k, d in enumerate(data):
        for i in range(len(d) - length + 1):
            place = first.setdefault(d[i : i + length], (k, i))
            if place != (k, i):
                came_from |= {(k, i + j): (place[0], place[1] + j) for j in range(length)}
        out.append(bytes(b for i, b in enumerate(d) if (k, i) not in came_from))
    for (k, i), place in came_from.items():
        while place in came_from:
            place = came_from[place]
        assert data[place[0]][place[1]] == data[k][i]
    return out


@pytest.mark.parametrize("sort_bytes", [1 << 21, 3000])
def test_first_copies_stay_whole(spark, monkeypatch, sort_bytes):
    monkeypatch.setattr(repeats, "SORT_BYTES", sort_bytes)
    rng = np.random.default_rng(5)
    length = 80

    def fresh(n):
        return "".join(rng.choice(list("abcdé \n"), n))

    passages = [fresh(int(n)) for n in rng.integers(40, 300, 12)]
    texts = [None, "", "a" * 500, "ab" * 90, passages[0], passages[0], fresh(79)]
    for _ in range(150):
        parts = [p[int(rng.integers(0, 60)) : len(p) - int(rng.integers(0, 60))] for p in rng.choice(passages, rng.integers(0, 4))]
        texts.append("".join(x for p in parts for x in (fresh(int(rng.integers(0, 60))), p)) + fresh(20))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(5)
    got = repeats.cut_repeats(docs, length, keep_first=True).select("row.doc_id", "cut.kept").collect()
    kept = {r["doc_id"]: bytes(r["kept"]) for r in got}
    assert kept == dict(enumerate(brute_force_keep_first(texts, length)))


def test_later_copies_go_whole_between_text_repeated_for_the_first_time(spark):
    rng = np.random.default_rng(6)
    passage, before, after = ("".join(rng.choice(list("abcdefgh "), 300)) for _ in range(3))
    texts = [passage, before + passage + after, before + passage + after + "."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = repeats.cut_repeats(docs, 200, keep_first=True).select("row.doc_id", "cut.kept").collect()
    assert {r["doc_id"]: bytes(r["kept"]).decode() for r in got} == {0: passage, 1: before + after, 2: "."}


@pytest.mark.parametrize("sort_bytes", [1 << 21, 3000])
def test_cut_repeats_equals_brute_force(spark, monkeypatch, sort_bytes):
    monkeypatch.setattr(repeats, "SORT_BYTES", sort_bytes)
    rng = np.random.default_rng(3)
    length = 80

    def fresh(n):
        return "".join(rng.choice(list("abcdé \n"), n))

    passages = [fresh(int(n)) for n in rng.integers(40, 300, 12)]
    texts = [None, "", "a" * 500, "ab" * 90, "é" * 120, fresh(79), passages[0], passages[0], fresh(5000)]
    for _ in range(120):
        parts = [p[int(rng.integers(0, 30)) : len(p) - int(rng.integers(0, 30))] for p in rng.choice(passages, rng.integers(0, 4))]
        texts.append("".join(x for p in parts for x in (fresh(int(rng.integers(0, 60))), p)) + fresh(20))
    rows = [(i if i % 50 else None, t) for i, t in enumerate(texts)]
    rows.append(rows[-1])
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumns({"id": F.lit(0), "cut": F.lit(1), "mark": F.lit("m")})
    got = repeats.cut_repeats(docs, length).select("row.doc_id", "row.text", "cut.kept", "cut.n_bytes", "cut.n_removed", "cut.n_spans").collect()
    result = Counter((r["doc_id"], r["text"], bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in got)
    expected = Counter((i, t, *e) for (i, t), e in zip(rows, brute_force_cut([t for _, t in rows], length)))
    assert result == expected
    assert repeats.cut_repeats(docs.limit(0), length).count() == 0


def test_cut_repeats_in_parts_of_a_long_text(monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 700)
    rng = np.random.default_rng(4)
    texts = [rng.integers(97, 123, n, dtype=np.uint8).tobytes() for n in (3000, 50, 200, 1500)]
    starts = {(row, offset + i) for rows, offsets, parts in repeats._text_blocks(texts, 200) for row, offset, part in zip(rows, offsets, parts) for i in range(len(part) - 199)}
    assert starts == {(row, i) for row, t in enumerate(texts) for i in range(len(t) - 199)}


def test_maximal_repeats_list_all_occurrences():
    # Made-up pieces: one passage after three different letters, a longer one after two of them.
    text, more = b"0123456789abcdefghij", b"klmnop"
    array = repeats.SuffixArray([b"x" + text + more + b"1", b"y" + text + more + b"2", b"z" + text + b"3"], 20)
    found = {n: sorted(array.piece[s]) for n, group in array.maximal_repeats(20) for s in [group]}
    assert found == {26: [0, 1], 20: [2]}


def test_nearest_neighbours_recall(spark, sf001):
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    copies = [(10_000 + i, rows[3][1]) for i in range(60)]
    odd = [(20_000, None), (20_020, []), (20_040, [0.0] * 64), (20_060, [float("nan")] * 64), (20_080, [None] + [1.0] * 63), (None, rows[1][1]), (20_100, [1.0, 2.0]), (20_101, [3.0, 1.0])]
    frame = spark.createDataFrame(rows + copies + odd, "vec_id long, embedding array<float>").withColumns({"id": F.lit(5), "rank": F.lit(6)})
    got = defaultdict(list)
    for r in vectors.nearest_neighbours(frame, "id % 20 = 0", k=20).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    usable = rows + copies
    ids, data = np.array([i for i, _ in usable]), np.array([v for _, v in usable], np.float32).astype(float)
    hits = total = 0
    for q, v in zip(ids, data):
        if q % 20 == 0:
            scores = (data * v).sum(axis=1)
            order = [k for k in np.lexsort((ids, -scores)) if ids[k] != q][:20]
            assert len(got[q]) == 20
            hits += len({i for i, _ in got[q]} & set(ids[order].tolist()))
            total += 20
            np.testing.assert_allclose([s for _, s in got[q]], sorted((s for _, s in got[q]), reverse=True))
    assert hits / total > 0.98
    assert got[20_100] == [(20_101, 5.0)]
    assert set(got) == {q for q in ids.tolist() if q % 20 == 0} | {20_100}
    assert vectors.nearest_neighbours(frame.limit(0), "id % 20 = 0").count() == 0


def test_nearest_neighbours_over_groups_and_parts(spark, monkeypatch):
    monkeypatch.setattr(vectors, "QUERY_GROUP", 30)
    monkeypatch.setattr(vectors, "VECTOR_PART", 400)
    data = np.random.default_rng(6).standard_normal((2000, 16))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in vectors.nearest_neighbours(frame, "id % 20 = 0", k=5).collect()}
    assert set(got) == {(q, rank) for q in range(0, 2000, 20) for rank in range(1, 6)}
    scores = data[::20] @ data.T
    scores[np.arange(100), np.arange(0, 2000, 20)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :5]
    assert np.mean([got[20 * q, rank + 1] in best[q] for q in range(100) for rank in range(5)]) > 0.95


def test_nearest_neighbours_hold_few_pairs_at_once():
    rng = np.random.default_rng(7)
    asked, data = rng.standard_normal((4096, 64)), rng.standard_normal((8192, 64))
    tracemalloc.start()
    group = vectors.QueryGroup(np.arange(4096), asked, 20)
    group.meet(np.arange(8192) + 4096, data)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # A table of all pairs takes 134 MB for each of its copies, even in single precision.
    assert peak < 130e6
    assert sum(batch.num_rows for batch in group.found()) == 4096 * 20


def test_shards_have_equal_counts_and_mixture(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 7}") for i in range(5000)] + [(None, None), (1, ""), (1, "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string").withColumn("shard", F.lit("x"))
    got = sharding.interleave_shards(docs, 8).collect()
    assert Counter((r["doc_id"], r["source"]) for r in got) == Counter(rows)
    slots, mixture = defaultdict(list), defaultdict(Counter)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        mixture[r["source"]][r["shard"]] += 1
    assert sorted(slots) == list(range(8))
    assert {len(s) for s in slots.values()} <= {len(rows) // 8, len(rows) // 8 + 1}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # Rows of equal fraction may stand on either side of a cut, at most one of each source.
    assert all(abs(c[k] - sum(c.values()) / 8) <= 1 + len(mixture) / 2 for c in mixture.values() for k in range(8))
    assert sharding.interleave_shards(docs.limit(0), 8).count() == 0


def test_archives_give_pages_back(spark):
    inner = "WARC/1.0\r\nWARC-Type: response\r\nPage-ID: 999\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    # Made-up pages; some payloads hold what looks like archive records.
    htmls = ["<p>é</p>", None, "", inner, inner * 3, "WARC/1.0\r\n", "x" + inner + "WARC/1.0\r\nContent-Length: 99999\r\n\r\n", "a\r\n\r\nb", "<p>é</p>", "y" * 200_000]
    htmls += [f"page {i} " + (inner if i % 7 == 0 else "") for i in range(60)]
    rows = [(i, f"http://example.org/{i}\r\nX: y" if i % 2 else None, h) for i, h in enumerate(htmls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1)).repartition(3)
    got = {r["page_id"]: r for r in warc.archive_pages(pages).collect()}
    assert sorted(got) == [i for i, _, _ in rows]
    first = {}
    for i, _, html in rows:
        data = (html or "").encode()
        original = first.setdefault(data, i)
        r = got[i]
        assert r["payload_bytes"] == len(data)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (r["record_type"], r["refers_to"]) == (("response", None) if original == i else ("revisit", original))
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_archives_read_twice_with_other_splits(spark, tmp_path):
    """Executors that come or go between two reads change how files are split."""
    inner = "WARC/1.0\r\nContent-Length: 5\r\n\r\nhello"
    rows = [(i, "http://example.org", f"page {i} " + (inner if i % 5 == 0 else "")) for i in range(400)]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        records = warc.read_records(spark, path)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "7001")
        found = {int(r["page_id"]): r["payload_bytes"] for r in records.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {i: len(html) for i, _, html in rows}


def test_archives_split_between_tasks(spark, tmp_path):
    rows = [(i, "http://example.org", f"{i}-" * (i % 50)) for i in range(1, 400)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    path = str(tmp_path / "archives")
    warc.write_archives(pages, path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7001")
    try:
        records = warc.read_records(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(int(r["page_id"]) for r in records) == [i for i, _, _ in rows]
    assert all(r["stated_digest"] == f"sha1:{r['payload_digest']}" for r in records if r["record_type"] == "response")


def test_toxicity_on_held_out_texts(spark):
    # Made-up sentences with made-up insults, some of them spelled with gaps.
    rng = np.random.default_rng(6)
    syllables = ["ba", "ko", "ri", "tu", "mel", "san", "dor", "fi", "gle", "po"]
    insults = ["zorgnak", "vexlump", "quidwort"]

    def disguised(word):
        kind = rng.integers(0, 4)
        return [word, ".".join(word), " ".join(word), word[:3] + word[2] + word[3:]][kind]

    rows = []
    for i in range(1500):
        words = ["".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(rng.integers(5, 60))]
        toxic = int(i % 6 == 0)
        if toxic:
            word = str(rng.choice(insults))
            words.insert(int(rng.integers(0, len(words))), word if i < 1000 else disguised(word))
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(5000, None), (5001, ""), (5002, "zz")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 1000] + [(5000, 1), (7, None)], "doc_id long, toxic int")
    score = toxicity.toxicity_score(docs, labels, F.col("text"))
    got = {r["doc_id"]: r["s"] for r in docs.select("doc_id", score.alias("s")).collect()}
    held = [(got[i] >= 0.5, bool(y)) for i, _, y in rows if i >= 1000]
    assert np.mean([a == b for a, b in held]) > 0.97
    assert all(0 <= s <= 1 for s in got.values()) and max(got[5000], got[5001], got[5002]) < 0.5
    unlabelled = toxicity.toxicity_score(docs, labels.limit(0), F.col("text"))
    assert docs.select(unlabelled.alias("s")).where("s < 0 OR s > 0.01").isEmpty()


def scores(docs, labels):
    score = toxicity.toxicity_score(docs, labels, F.col("text"))
    return {r["doc_id"]: r["s"] for r in docs.select("doc_id", score.alias("s")).collect()}


def test_toxicity_learns_threats_made_of_ordinary_words(spark):
    # Made-up sentences; every word of the threat is common in harmless ones.
    rng = np.random.default_rng(8)
    words = (
        "we know where you live the garden is green and they walk home late from town with bread for old friends who sing "
        "about rain over small hills while dogs sleep near warm stones"
    ).split()
    rows = []
    for i in range(900):
        text = [str(w) for w in rng.choice(words, rng.integers(8, 40))]
        if i % 4 == 0:
            text[3:3] = ["know", "where", "you", "live"]
        rows.append((i, " ".join(text), int("know where you live" in " ".join(text))))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 600], "doc_id long, toxic int")
    got = scores(docs, labels)
    assert np.mean([(got[i] >= 0.5) == bool(y) for i, _, y in rows if i >= 600]) > 0.95


def test_toxicity_with_half_the_labels_toxic_and_some_wrong(spark):
    # Made-up insults; one insulting text in ten is marked as clean.
    rng = np.random.default_rng(9)
    syllables = ["ba", "ko", "ri", "tu", "mel", "san", "dor", "fi", "gle", "po"]
    rows = []
    for i in range(900):
        text = ["".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(rng.integers(5, 40))]
        if i % 2:
            text.insert(2, str(rng.choice(["zorgnak", "vexlump", "quidwort"])))
        rows.append((i, " ".join(text), i % 2))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y if i % 20 != 1 else 0) for i, _, y in rows if i < 600], "doc_id long, toxic int")
    got = scores(docs, labels)
    assert np.mean([(got[i] >= 0.5) == bool(y) for i, _, y in rows if i >= 600]) > 0.95
    # Labels that tell nothing, no documents, repeated rows and one very long text.
    same = spark.createDataFrame([(1, "a b"), (2, "a b"), (2, "a b")], "doc_id long, text string")
    assert all(0 <= s <= 1 for s in scores(same, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")).values())
    assert scores(docs.limit(0), labels) == {}
    long = spark.createDataFrame([(-1, "koba melsan " * 100_000 + "zorgnak"), (-2, "koba melsan " * 100_000)], "doc_id long, text string")
    got = scores(docs.unionByName(long), labels)
    assert got[-1] >= 0.5 > got[-2]


def test_held_out_labels_teach_nothing(spark, tmp_path):
    # Made-up insults; the labels of the held-out fifth are turned round in the second folder.
    rows = [(i, f"koba melsan {i} dorfi " + ("zorgnak" if i % 3 == 0 else "gletu"), int(i % 3 == 0)) for i in range(200)]
    held = {i for i, _, _ in rows if zlib.crc32(str(i).encode()) % 5 == 0}
    got = []
    for name in ("right", "turned"):
        spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels = [(i, 1 - y if name == "turned" and i in held else y) for i, _, y in rows]
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        got.append({r["doc_id"]: r for r in jobs.score_toxicity(spark, f"{tmp_path}/{name}").collect()})
    assert {i for i, r in got[0].items() if r["held_out"]} == held
    assert [r["predicted"] for _, r in sorted(got[0].items())] == [y for _, _, y in rows]
    assert all(r["score"] == pytest.approx(got[1][i]["score"]) for i, r in got[0].items())


def test_worst_parts_equal_the_kernel_machine_on_every_part():
    trainer = toxicity.Trainer(["idiot", "table", "garden"], ["where you live", "live you live"])
    model = trainer.fit({"idiot": 2.0, "where you live": 1.0}, {"table": 1.0, "the": 3.0, "live you live": 1.0})
    texts = ["The idiiot, at a table", "know where you live", "live, you live where you", "", "a"]

    def plain(part):
        if " " not in part:
            return toxicity.word_margins(trainer.kernel, [part], model.letters, model.bias)[0]
        a, b, c = part.split()
        total = sum(w * model.pairs.get(pair, 0.0) for pair, w in (((a, b), 1), ((b, c), 1), ((a, c), toxicity.DECAY)))
        return model.bias + total / toxicity.Runs.LENGTH if total > 0 else toxicity.MILDEST

    for text, [(margin, part)] in zip(texts, toxicity.TextScorer(model).worst_parts(texts)):
        words = text.lower().replace(",", "").split()
        parts = words + [" ".join(words[i : i + 3]) for i in range(len(words) - 2)]
        assert margin == pytest.approx(max(map(plain, parts), default=toxicity.MILDEST))
        assert not parts or plain(part) == pytest.approx(margin)


def test_kernel_counts_common_subsequences():
    def plain(a, b):
        def grams(word):
            word, out = f"^{word}$", defaultdict(float)
            for i in range(len(word)):
                for j in range(i + 1, len(word)):
                    for k in range(j + 1, len(word)):
                        out[word[i] + word[j] + word[k]] += toxicity.DECAY ** (k - i)
            return out

        x, y = grams(a), grams(b)
        dot = lambda u, v: sum(u[g] * v[g] for g in u if g in v)
        return dot(x, y) / (dot(x, x) * dot(y, y)) ** 0.5

    words = ["idiot", "idiiot", "abab", "aaaa", "tidy", "ab"]
    kernel = toxicity.Subsequences()
    got = toxicity.kernel_values(kernel, words, toxicity.landmark_table(kernel, words))
    np.testing.assert_allclose(got, [[plain(a, b) for b in words] for a in words], rtol=1e-9)
