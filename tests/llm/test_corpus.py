"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests. The rows hold NULLs, empty, short and long texts, repeated rows and
columns whose names clash with those that the operators add.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm import (digests, exact_dedup, id_files, jaccard_join, language, lexical_order, mixing, packing, token_counts,
                           url_lists, weak_labels)
from starforge.llm.components import connected
from starforge.llm.encoding import IdEncoder, PieceCounter

SCHEMA = "doc_id long, text string, lang string, source string, size int, token string, root string"


def tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def made_up_rows() -> list[tuple]:
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7))) for _ in range(900)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([3, 40, 120, 300]))) for _ in range(90)]
    for base in texts[:12]:  # near copies: a few words changed
        for changes in (1, 2, 5):
            copy = base.split(" ")
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [texts[5], texts[5].replace(" ", " \n\t"), texts[40].upper(), None, None, "", " ", "\n", "one", "ONE", "!!!",
              " ".join(rng.choice(words) for _ in range(9000)), "a  b", "a b", "x y", "😀" * 30]
    rows = [(i * 3, t, None, None if i % 11 == 0 else f"s{i % 4}", 1, "t", "r") for i, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def components(rows, n, percent):
    sets, root = {}, {r[0]: r[0] for r in rows}
    for r in rows:
        w = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or ""))
        sets[r[0]] = {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


@pytest.mark.parametrize("block, bucket", [(4_000_000, 4096), (900, 4)])
def test_similar_groups_equal_brute_force(docs, rows, monkeypatch, block, bucket):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(jaccard_join, "BUCKET_ROWS", bucket)
    for n, percent in ((4, 85),) if block > 900 else ((5, 80),):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs, n, percent).collect()}
        assert got == components(rows, n, percent)


def test_pages_of_one_template_never_meet(spark, monkeypatch):
    # Pages made up for the test: 40 equal words and a number in the middle, so that 4 of 38 shingles differ.
    monkeypatch.setattr(jaccard_join, "BUCKET_ROWS", 50)
    words = [f"w{i}" for i in range(40)]
    pages = [(i, " ".join([*words[:20], str(i), *words[20:]])) for i in range(300)]
    classes = jaccard_join.sketches(spark.createDataFrame(pages, "doc_id long, text string"), 4, 85).withColumn("first_id", F.col("doc_id"))
    assert jaccard_join.candidate_groups(classes, 85).isEmpty()


def test_drop_similar_keeps_one_of_each_group(docs, rows):
    kept = jaccard_join.drop_similar(docs)
    assert kept.schema.names == docs.schema.names
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (_, c) in components(rows, 5, 80).items() if i == c)


def test_connected_chain_and_empty(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {(r.node, r.root) for r in connected(chain).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}
    assert connected(chain.limit(0)).count() == 0


def test_exact_duplicates_equal_brute_force(docs, rows):
    norm = {r[0]: re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in rows}
    groups = defaultdict(list)
    for i, t in norm.items():
        groups[t].append(i)
    got = {r.doc_id: tuple(r[1:]) for r in exact_dedup.duplicates(docs).collect()}
    assert got == {i: (min(groups[t]), len(groups[t]), min(groups[t]) == i, hashlib.sha256(t.encode()).hexdigest())
                   for i, t in norm.items()}
    kept = exact_dedup.drop_duplicates(docs.union(docs.limit(20)))
    assert Counter(r.doc_id for r in kept.collect()) == Counter(min(g) for g in groups.values())
    assert kept.schema.names == docs.schema.names


def test_mix_reaches_targets_and_agrees_with_its_report(docs, rows):
    report = {r.doc_id: r for r in mixing.mix_report(docs).collect()}
    sizes, taken, target = Counter(), Counter(), {}
    for i, text, _, source, *_ in rows:
        r = report[i]
        assert r.size == len(words_of(text)) and 0 <= r.taken <= 3 * r.size
        sizes[source] += r.size
        taken[source] += r.taken
        target[source] = r.target
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 3 * sizes[s] + 1e-6 for s in sizes)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    level = [target[s] / (k % 3 + 1) for k, s in enumerate(order) if target[s] < 3 * sizes[s] - 1e-6]
    assert max(level) == pytest.approx(min(level))
    mixed = Counter()
    out = mixing.mix(docs)
    for r in out.collect():
        mixed[r.doc_id] += len(words_of(r.text))
    assert out.schema.names == docs.schema.names
    assert mixed == Counter({i: r.taken for i, r in report.items() if r.taken})


def test_mix_interleaves_sources_and_keeps_copies_apart(spark):
    rows = [(i, "w " * 10, "abc"[i % 3]) for i in range(600)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for at in range(0, 540, 60):  # weights 1, 2, 3 hold in every stretch
        share = Counter(r.source for r in mixed[at:at + 60])
        assert all(abs(share[s] - 10 * w) <= 2 for s, w in zip("abc", (1, 2, 3)))
    places = defaultdict(list)
    for at, r in enumerate(mixed):
        places[r.doc_id].append(at)
    gaps = [b - a for p in places.values() for a, b in zip(p, p[1:])]
    assert len(gaps) > 90 and min(gaps) > 300


def test_encoders_equal_their_libraries():
    import sentencepiece
    rng = random.Random(1)
    parts = ["a", "The", " ", "  ", "\n", " ", "\t", ".", ",", "é", "́", "<|endoftext|>", "<s>", "'s", "12", "\x1c", "Σ", "你好",
             "▁", "🙂", "\0", "　", "foo", "ﬁ", " "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        own = IdEncoder(tokenizer(name), limit=50)
        assert all(own.encode(t).tolist() == own.tokenizer.encode(t, add_special_tokens=False).ids for t in texts)
    own = PieceCounter(tokenizer("piece_bpe_32k.model"), limit=50)
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    assert all(own.count(t, {"a": own.seen["a"]}) == len(model.encode(t)) for t in texts)


def test_token_counts(docs, rows):
    import sentencepiece
    path = tokenizer("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: tuple(r[1:]) for r in token_counts.token_counts(docs, path, limit=200).collect()}
    expected = {r[0]: len(model.encode(r[1] or "")) for r in rows}
    assert got == {r[0]: (len((r[1] or "").encode()), expected[r[0]], expected[r[0]] > 200) for r in rows}


def test_frequent_chunks_come_from_all_documents(spark):
    rows = [(i, f"common{i % 7} rare{i} rarer{i}") for i in range(7000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = token_counts.frequent_chunks(docs, tokenizer("piece_bpe_32k.model"), size=20)
    assert found.keys() == {f"common{i}" for i in range(7)}
    docs = spark.createDataFrame([(i, f"text{i % 200}") for i in range(4000)], "doc_id long, text string")
    assert len(token_counts.frequent_chunks(docs, tokenizer("piece_bpe_32k.model"))) == 200


def test_id_files_round_trip(spark, docs, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(id_files, "CHUNK_IDS", 2000)
    monkeypatch.setattr(id_files, "BLOCK_IDS", 700)
    encoder, path = IdEncoder(tokenizer("byte_bpe_50k.json")), f"{tmp_path}/ids"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that several parts are written
    try:
        id_files.write_ids(docs.union(docs.where("doc_id = 9")), tokenizer("byte_bpe_50k.json"), 0, path)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    chunks = spark.read.parquet(path).groupBy("part").count().collect()
    assert len(chunks) > 1 and max(r["count"] for r in chunks) > 1
    start = 0
    whole, digests_only = (id_files.read_ids(spark, path, digest=d).orderBy("start").collect() for d in (False, True))
    written = sorted([*rows, *[r for r in rows if r[0] == 9]], key=lambda r: r[0])
    for row, digest, (i, text, *_) in zip(whole, digests_only, written, strict=True):
        ids = [*encoder.encode(text).tolist(), 0]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (i, start, len(ids), ids)
        assert tuple(digest) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)


def test_packing_places_every_id_once_without_padding(docs, rows):
    path = tokenizer("word_bpe_49k.json")
    encoder = IdEncoder(path)
    ids = {r[0]: np.append(encoder.encode(r[1]), 2).astype("<u4") for r in rows}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, path, end_id=2, window=256).collect():
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length]) and r.doc_tokens == len(ids[r.doc_id])
        by_doc[r.doc_id].append((r.start, r.length))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for pieces, total in [*[(p, len(ids[i])) for i, p in by_doc.items()], *[(p, None) for p in by_sequence.values()]]:
        at = 0
        for start, length in sorted(pieces):
            assert start == at
            at += length
        assert at == total if total else at <= 256 and at & (at - 1) == 0
    assert by_doc.keys() == ids.keys()


def test_neighbours_are_scored_by_all_terms():
    rng = np.random.default_rng(3)
    docs = [(rng.zipf(1.3, n) % 3000).astype("H") for n in rng.integers(1, 900, 80)]
    counts = np.stack([np.bincount(d, minlength=3000) for d in docs])
    spread, lengths = (counts > 0).sum(0), counts.sum(1, keepdims=True)
    weight = (np.log1p((80 - spread + 0.5) / (spread + 0.5)) * counts * 2.2
              / (counts + 1.2 * (0.25 + 0.75 * lengths / lengths.mean())))
    index = packing.LexicalIndex(docs)
    for doc in range(80):
        assert index.scores(doc) == pytest.approx(weight[:, counts[doc] > 0].sum(1), rel=1e-4)


@pytest.mark.parametrize("kind", ["u2", "u4"])
@pytest.mark.parametrize("ids", [[], [7], [5, 0, 5, 65535, 5, 0]])
def test_distinct_terms_and_their_counts(ids, kind):
    terms, counts = lexical_order.distinct_terms(np.array(ids, kind))
    assert terms.dtype == kind and dict(zip(terms.tolist(), counts.tolist())) == Counter(ids)
    assert terms.tolist() == sorted(set(ids))


def test_copies_of_a_document_never_share_a_sequence():
    rng = np.random.default_rng(2)
    docs = [rng.integers(3, 500, 60).astype("H") for _ in range(40)]
    docs, names = docs * 3, [*range(40)] * 3
    for pieces in packing.pack_shard(docs, 256, names):
        assert len({names[doc] for doc, _, _ in pieces}) == len(pieces)


def test_related_documents_of_distant_partitions_share_windows(spark, monkeypatch):
    path = tokenizer("word_bpe_49k.json")
    monkeypatch.setattr(packing, "SHARD_IDS", 8_000)
    rng = random.Random(6)
    topics = [["".join(rng.choice(letters) for _ in range(4)) for _ in range(60)]
              for letters in ("abcd", "efgh", "ijkl", "mnop", "qrst", "uvwx", "äöüß", "1234")]
    rows = [(i, " ".join(rng.choice(topics[i % 8]) for _ in range(60))) for i in range(400)]
    windows = defaultdict(set)
    for r in packing.pack(spark.createDataFrame(rows, "doc_id long, text string").repartition(8), path, 2, 1024).collect():
        windows[r.sequence_id].add(r.doc_id)
    pairs = [a % 8 == b % 8 for docs in windows.values() for a in docs for b in docs if a < b]
    near = {(a, b) for docs in windows.values() for a in docs for b in docs if a < b and a % 8 == b % 8}
    assert sum(pairs) > 0.6 * len(pairs) and any(b - a > 200 for a, b in near)


def test_digests_follow_the_edit(docs, rows):
    got = {r.doc_id: r for r in digests.fingerprints(docs).collect()}
    order = sorted(rows, key=lambda r: -r[0])
    by_text = defaultdict(set)
    for k, (i, text, *_) in enumerate(order):
        text, following = text or "", order[(k + 1) % len(order)][1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[i].near_next <= 1
        if len(text) > 300 and len(following) > 300:
            assert 0.2 < got[i].near_edited < 0.95
        by_text[text].add(got[i].fingerprint)
    assert all(len(f) == 1 for f in by_text.values())


def test_language_gradient_equals_finite_difference():
    rng = np.random.default_rng(0)
    network = language.Network.new(["a", "b"], rng)
    text, valid, _ = language.windows([b"some text", b"another one that is longer"])
    label = np.array([0, 1])

    def loss():
        p = network.probabilities(text, valid)
        return -(np.log(p[label, :, [0, 1]].T) * valid).sum() / valid.sum()

    for weight, slope in zip(network.weights(), network.gradients(text, valid, label)):
        k = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        old = weight[k]
        weight[k] = old + 0.01
        high = loss()
        weight[k] = old - 0.01
        low = loss()
        weight[k] = old
        assert (high - low) / 0.02 == pytest.approx(slope[k], rel=0.05, abs=1e-4)


def test_without_a_network_all_texts_with_letters_stay(docs, rows):
    kept = language.keep_identified(docs, None).collect()
    assert sorted(r.doc_id for r in kept) == [r[0] for r in rows if any(map(str.isalpha, r[1] or ""))]


def test_language_and_quality_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "12 !"), (-4, "\n")], "doc_id long, text string")
    network = language.learn(docs)
    found = language.identify(docs.where(language.held_out(F.col("doc_id"))), network).join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert {(r.lang_pred, r.score) for r in language.identify(odd, network).collect()} == {("und", 0.0)}
    assert language.keep_identified(odd, network).count() == 0
    # Texts with known letters in no language's order are rejected, those of the table stay.
    strict = language.learn(docs, reject=True)
    unseen = docs.where(language.held_out(F.col("doc_id")) & F.col("text").rlike(r"\p{L}"))
    assert language.keep_identified(unseen, strict).count() >= 0.99 * unseen.count()
    noise = F.array_join(F.shuffle(F.split("text", ""), 4), "")
    assert language.keep_identified(unseen.withColumn("text", noise), strict).count() <= 0.1 * unseen.count()
    assert language.learn(docs.limit(0)) is None
    weights = weak_labels.learn(docs)  # never sees a label
    rated = weak_labels.rate(docs, weights).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    share = rated.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    kept = {r.quality: r.kept for r in share.collect()}
    assert kept[1] > 0.97 and kept[0] < 0.2
    assert weak_labels.rate(odd, weights).where("kept and doc_id in (-1, -2)").count() == 0


def test_repetition_is_seen_at_any_length():
    rng = random.Random(8)
    repeated = "the same few words come back again and again in this line.".split() * 700
    plain = [f"w{rng.randrange(50 if rng.random() < 0.4 else 5000)}" for _ in range(8000)]
    sameness = list(weak_labels.LABELLERS).index("sameness")
    for text, vote in ((repeated, weak_labels.BAD), (plain, weak_labels.GOOD)):
        for words in (900, 1990, 2010, 7900):
            assert weak_labels.votes(" ".join(text[:words])) // 3 ** sameness % 3 == vote


def test_urls_are_judged_as_of_their_fetch_time(spark):
    entries = spark.createDataFrame([("bad.com", "2024-02-01", "block"), ("bad.com", "2024-04-01", "allow"),
                                     ("ok.bad.com", "2024-01-01", "allow"), (None, "2024-01-01", "block"),
                                     ("tie.com", "2024-01-01", "allow"), ("tie.com", "2024-01-01", "block")],
                                    "domain string, listed_at string, action string").withColumn("listed_at", F.to_timestamp("listed_at"))
    cases = [("http://bad.com/x", "2024-01-31", False), ("http://bad.com/x", "2024-02-01", True), ("https://u@a.BAD.com:8/", "2024-03-01", True),
             ("http://bad.com", "2024-04-01", False), ("http://ok.bad.com/", "2024-03-01", False), ("http://notbad.com", "2024-03-01", False),
             ("http://tie.com?q", "2024-03-01", True), (None, "2024-03-01", False), ("no url", "2024-03-01", False), ("http://bad.com", None, False)]
    captures = spark.createDataFrame([(k, u, t) for k, (u, t, _) in enumerate(cases)], "page_id long, url string, fetched_at string")
    got = url_lists.judge(captures.withColumn("fetched_at", F.to_timestamp("fetched_at")), entries).collect()
    assert {r.page_id: r.blocked for r in got} == {k: b for k, (_, _, b) in enumerate(cases)}


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    assert jaccard_join.similar_groups(none).count() == 0
    assert exact_dedup.duplicates(none).count() == 0
    assert mixing.mix_report(none).count() == 0
    assert digests.fingerprints(none).count() == 0
    assert weak_labels.rate(none, weak_labels.learn(none)).count() == 0
    path = tokenizer("word_bpe_49k.json")
    assert packing.pack(none, path, end_id=2).count() == 0
    id_files.write_ids(none, path, 2, f"{tmp_path}/ids")
    assert id_files.read_ids(spark, f"{tmp_path}/ids").count() == 0
    assert token_counts.token_counts(none, tokenizer("piece_bpe_32k.model"), 9).count() == 0
