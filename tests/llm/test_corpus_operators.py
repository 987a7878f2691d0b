"""Each corpus operator against a brute-force version, on rows that the tests make up."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tootlens.llm import alignment, bpe, language, licenses, mixing, near_duplicates, quality_rules, repeats, sharding, spelling, text_model, token_store, vector_search
from tootlens.llm.common import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone cloud amber field winter copper lantern harbor meadow signal thunder velvet walnut zephyr orchid".split()
SPACES = " \t\n\x0b\x0c\r"


def words(text):
    return [w for w in "".join(" " if c in SPACES else c for c in text or "").split(" ") if w]


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, shared passages, repeated rows, nulls, empty and odd ones."""
    rng = random.Random(3)
    out = []
    for i in range(60):
        text = " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(rng.choice([3, 60, 200])))
        out.append((i, text, rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b", None]), len(text)))
    base = out[5][1] if len(out[5][1]) > 400 else " ".join(w + str(i) for i, w in enumerate(WORDS * 8))
    passage = " ".join(f"passage{i}" for i in range(20))
    for i in range(60, 75):
        changed = base.split(" ")
        changed[i % len(changed)] = f"new{i}"
        out.append((i, " ".join(changed), "en", "a", None))
    for i in range(75, 80):
        out.append((i, f"{out[i - 70][1]}\n{passage}\n{out[i - 60][1]}", "en", "b", None))
    odd = ["", " \t\n ", None, "é" * 120 + " 文字 🙂 x\x85y\xa0z", "aaaa " * 300, "!!! ### $$$ <|endoftext|>", "one", "One", "one two", "ONE TWO", "x" * 70_000, "don't stop  12  \n\n  end \x00 \x1c"]
    out += [(100 + i, text, "fr", "c", None) for i, text in enumerate(odd)]
    out += [out[3], out[3], (None, out[8][1], None, None, None), (None, None, None, None, None)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def same(actual, expected):
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_encode_matches_tiktoken(docs, rows, empty):
    import tiktoken

    from tootlens.llm.pretokens import PATTERN

    vocabulary = tokenizer_file(None, "byte_bpe_50k.tiktoken")
    ranks = {piece: i for i, piece in enumerate(bpe.read_ranks(vocabulary))}
    peer = tiktoken.Encoding("peer", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = []
    for doc_id, text, *_ in rows:
        ids = peer.encode_ordinary(text or "") if len(text or "") < 10_000 else None
        raw = (text or "").encode()
        if ids is not None:
            expected.append((doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(raw).hexdigest()))
    got = bpe.round_trip_digests(docs, vocabulary).collect()
    long = [r for r in got if r["doc_id"] == 110]
    assert long[0]["decoded_sha256"] == hashlib.sha256(b"x" * 70_000).hexdigest()
    same([r for r in got if r["doc_id"] != 110], expected)
    assert bpe.round_trip_digests(empty, vocabulary).count() == 0


def test_token_shards(docs, rows, empty):
    from tokenizers import Tokenizer

    data = tokenizer_file(None, "byte_bpe_50k.json")
    peer = Tokenizer.from_buffer(data)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    expected, start = [], 0
    for doc_id, text, *_ in ordered:
        ids = np.array([*peer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    shards = token_store.write_tokens(docs, data, text_bytes=20_000)
    assert shards.count() > 2
    same(token_store.read_digests(shards).collect(), expected)
    assert token_store.read_digests(token_store.write_tokens(empty, data)).count() == 0


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, 5_000))
    index = token_store.PerfectHash.build(keys)
    assert sorted(index.slots(keys)) == list(range(len(keys)))
    shard = token_store.TokenShard(token_store.shard_bytes(np.array([4, 9]), 0, np.array([2, 3]), np.array([7, 0, 0], np.uint16)))
    assert shard.get(4).tolist() == [7, 0] and shard.get(9).tolist() == [0] and shard.get(5) is None


def near_groups(texts, length):
    """Shingle set of every text, and the lowest position of its group, by comparing all pairs."""

    def shingles(text):
        found = words((text or "").translate({c: c + 32 for c in range(65, 91)}))
        return {tuple(found[i : i + length]) for i in range(max(1, len(found) - length + 1))} if found else set()

    sets = [shingles(text) for text in texts]
    group = list(range(len(texts)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                group[max(root(i), root(j))] = min(root(i), root(j))
    return sets, [root(i) for i in range(len(texts))]


@pytest.mark.parametrize("length", [2, 5])
def test_near_duplicates_that_share_a_passage(spark, length):
    """Made-up texts just above and below the threshold: one passage with words of their own, or with changed words."""
    rng = random.Random(7)
    passage = [f"common{i}" for i in range(60)]
    texts = [" ".join(passage + [f"own{i}x{k}" for k in range(rng.randrange(4, 14))]) for i in range(150)]
    for i in range(150):
        changed = list(passage)
        for at in rng.sample(range(60), rng.randrange(1, 6)):
            changed[at] = f"changed{rng.randrange(60)}"
        texts.append(" ".join(changed[rng.randrange(3) :]))
    sets, roots = near_groups(texts, length)
    assert 2 < len(set(roots)) < len(texts)
    docs = spark.createDataFrame([(i, text, "en", "a", len(text)) for i, text in enumerate(texts)], SCHEMA)
    got = near_duplicates.group_documents(docs, length).select("doc_id", "n_shingles", "component_id", "kept")
    same(got.collect(), [(i, len(sets[i]), low, i == low) for i, low in enumerate(roots)])


@pytest.mark.parametrize("length", [2, 5])
def test_near_duplicates(docs, rows, empty, length):
    sets, roots = near_groups([r[1] for r in rows], length)
    lows = defaultdict(list)
    for i, r in enumerate(rows):
        if r[0] is not None:
            lows[roots[i]].append(r[0])
    expected = []
    for i, r in enumerate(rows):
        low = min(lows[roots[i]], default=None)
        expected.append((r[0], len(sets[i]), low, r[0] == low))
    got = near_duplicates.group_documents(docs, length).select("doc_id", "n_shingles", "component_id", "kept")
    same(got.collect(), expected)
    assert near_duplicates.group_documents(empty, length).count() == 0


def test_drop_near_duplicates_by_five_words(docs, rows, spark):
    sets, roots = near_groups([r[1] for r in rows], 5)
    left = near_duplicates.drop_near_duplicates(docs).collect()
    assert {len(r) for r in left} == {5}
    groups = {roots[i] for i, s in enumerate(sets) if s}
    assert len(left) == len(groups) + sum(not s for s in sets)

    # Made-up texts: three changed words in 100 leave 0.89 of the two-word shingles, but 0.73 of the longer ones.
    text = [f"word{i}" for i in range(100)]
    changed = [f"new{i}" if i in (20, 50, 80) else w for i, w in enumerate(text)]
    pair = spark.createDataFrame([(i, " ".join(t), "en", "a", None) for i, t in enumerate((text, changed))], SCHEMA)
    assert near_duplicates.drop_near_duplicates(pair).count() == 2


def test_repeated_passages(docs, rows, empty):
    data = [(2**63 - 1 if r[0] is None else r[0], (r[1] or "").encode(), r[0]) for r in rows]
    first = {}
    for key, text, _ in data:
        for i in range(len(text) - 49):
            window = text[i : i + 50]
            first[window] = min(first.get(window, key), key)
    expected = []
    for key, text, doc_id in data:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < key:
                gone[i : i + 50] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        expected.append((doc_id, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    columns = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    same(repeats.remove_repeats(docs).select(*columns).collect(), expected)
    assert repeats.remove_repeats(empty).count() == 0
    assert repeats.cut_repeats(docs).columns == docs.columns


def test_common_anchors_are_split(docs, monkeypatch):
    columns = ["id", "n_removed", "kept_sha256"]
    before = repeats.remove_repeats(docs).select(*columns).collect()
    monkeypatch.setattr(repeats, "COMMON", 2)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 20_000)
    same(repeats.remove_repeats(docs).select(*columns).collect(), map(tuple, before))


def test_field_in_many_contexts(spark):
    """Two made-up logs: the second has the lines of the first in reverse order, so nothing of it is new."""
    rng = np.random.default_rng(4)
    letters = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8)
    draft = rng.choice(letters, 1_000_000)
    # The field with the lowest hash is the anchor of every window that holds it.
    at = int(np.argmin(repeats.gram_hashes(draft, repeats.GRAM)))
    field = draft[at : at + repeats.GRAM].tobytes().decode()
    lines = [line.tobytes().decode() + field for line in rng.choice(letters, (3_000, 32))]
    logs = spark.createDataFrame([(1, "".join(lines)), (2, "".join(reversed(lines)))], "doc_id long, text string")
    # Two documents hold the field, but so often that its windows are dealt out one by one.
    found = repeats.shared_anchors(logs.selectExpr("int(doc_id) as block", "doc_id as id", "text"), 1).collect()
    assert all(np.frombuffer(r["data"][1], bool).any() for r in found)
    got = {r["id"]: (r["n_bytes"], r["n_removed"]) for r in repeats.remove_repeats(logs, with_text=False).collect()}
    assert got == {1: (156_000, 0), 2: (156_000, 156_000)}


def level_targets(sizes):
    """Words per source by halving: the level at which weight times level, at most twice the size, adds up to 150%."""
    weights = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
    at = lambda level: [min(2 * size, weight * level) for size, weight in zip(sizes, weights, strict=True)]
    low, high = 0.0, 2.0 * sum(sizes)
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (low, middle) if sum(at(middle)) > 1.5 * sum(sizes) else (middle, high)
    return at(high)


def test_mix(docs, rows, empty):
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len(words(r[1]))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = dict(zip(order, level_targets([sizes[s] for s in order]), strict=True))
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(t <= 2 * sizes[s] + 1e-6 for s, t in targets.items())
    placed, pieces = mixing.mix(docs, block_words=100)
    got = mixing.taken_words(placed, pieces).drop("text_key").collect()
    same([(r["doc_id"], r["size"], r["source_size"], round(r["target"], 6)) for r in got], [(r[0], len(words(r[1])), sizes[r[3]], round(targets[r[3]], 6)) for r in rows])
    assert all(r["taken"] <= 2 * r["size"] for r in got)
    taken = Counter()
    for r in got:
        taken[(r["source_size"], round(r["target"], 6))] += r["taken"]
    assert all(abs(total - target) <= 1 for (_, target), total in taken.items())
    same(mixing.taken_words(*mixing.mix(docs, block_words=100)).drop("text_key").collect(), map(tuple, got))
    assert mixing.taken_words(*mixing.mix(empty)).count() == 0
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_mix_of_more_sources_than_documents_in_a_task(spark):
    made = spark.range(100_001).selectExpr("id as doc_id", "concat('host', id % 100000, '.example') as source", "repeat('word ', int(id % 7) + if(id = 5, 90000, 0)) as text")
    got = mixing.taken_words(*mixing.mix(made)).toPandas()
    by_source = got.assign(source=[f"host{i % 100_000}.example" for i in got["doc_id"]]).groupby("source").agg({"size": "sum", "target": "first", "taken": "sum"}).sort_index()
    assert len(got) == 100_001 and np.allclose(by_source["target"], level_targets(by_source["size"].tolist()), atol=1e-6)
    assert (abs(by_source["taken"] - by_source["target"]) <= 1).all()


def test_schedule_follows_weights(spark):
    sources = spark.createDataFrame(list(enumerate([600_000.0, 300_000.0, 100_000.0, 5.0])), "number long, target double")
    slots = mixing.schedule(sources, 1_000).orderBy("slot").collect()
    for end in (100, 500, 1_000):
        seen = Counter(r["number"] for r in slots[:end])
        assert all(abs(seen[i] - end * share) <= 4 for i, share in enumerate((0.6, 0.3, 0.1)))
    assert [r["block"] for r in slots if r["number"] == 3] == [0]


def test_shards(docs, rows, empty):
    got = sharding.assign_shards(docs, 5).collect()
    same([(r["doc_id"], r["size"], r["text_crc32"]) for r in got], [(r[0], len((r[1] or "").encode()) + 16, zlib.crc32((r[1] or "").encode())) for r in rows])
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(empty, 5).count() == 0


def test_shards_are_even(spark):
    made = spark.range(20_000).selectExpr("id as doc_id", "if(id % 10 < 3, 'copy', repeat(cast(id as string), int(id % 50))) as text")
    sizes = [r["sum(size)"] for r in sharding.assign_shards(made, 8).groupBy("shard").sum("size").collect()]
    assert len(sizes) == 8 and max(sizes) < 1.03 * min(sizes)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    made = [(i, rng.normal(size=8).tolist()) for i in range(300)]
    made += [(300, made[7][1]), (301, None), (302, [1.0] * 7 + [None]), (303, [float("nan")] * 8), (None, [1.0] * 8), (304, [float("inf")] * 8), (305, [2.0, 3.0]), (350, [1.0, 1.0])]
    df = spark.createDataFrame(made, "vec_id long, embedding array<float>")
    vectors = df.select("vec_id", vector_search.whole_numbers(df["embedding"]).alias("vector"))
    got = vector_search.top_k(vectors, vectors["vec_id"] % 50 == 0).collect()
    whole = {i: np.floor(np.float32(v).astype(float) * 256) for i, v in made[:301] + made[-2:] if i is not None}
    expected = []
    for q in whole:
        if q % 50 == 0:
            best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:5]
            expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    same(got, expected)
    assert vector_search.top_k(vectors.limit(0), vectors["vec_id"] % 50 == 0).count() == 0


def test_measures(docs, rows, empty, spark):
    expected = []
    for r in rows:
        text = r[1] or ""
        found = words(text)
        windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        counts = Counter(windows)
        covered = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if words(line)]
        expected.append((r[0], len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    same(quality_rules.measures(docs).select(*columns).collect(), expected)
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (2, None)], "doc_id long, quality int")
    assert quality_rules.filter_quality(docs, labels).count() == len(rows)
    assert quality_rules.filter_quality(empty, labels).count() == 0


def test_rules_on_held_out_documents(spark):
    """Texts full of symbols, made up for the test, are labelled bad; rules must find others of their kind."""
    made = spark.range(3_000).selectExpr("id as doc_id", "array_join(transform(sequence(1, 60), i -> concat(if(id % 5 = 0 and i % 3 = 0, '#$', ''), 'w', hash(id, i))), ' ') as text")
    labels = made.where("doc_id < 2000").selectExpr("doc_id", "int(doc_id % 5 != 0) as quality")
    judged = quality_rules.filter_quality(made, labels).where("doc_id >= 2000").collect()
    assert all(r["kept"] == (r["doc_id"] % 5 != 0) for r in judged)


def test_licenses(spark, docs, empty):
    notice = "Licensed under the Apache License, Version 2.0."
    texts = [f"é Intro. {notice} Outro.", "Licensed beneath the Apache License, really Version 2.0", "the License of the river", None, "", notice + " x " + notice]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, license int")
    got = [(r["doc_id"], r["license"], r["matched_words"], r["span_start"], r["span_end"]) for r in licenses.scan(df).orderBy("doc_id", "span_start").collect()]
    assert got == [(0, "Apache-2.0", 8, 9, 55), (1, "Apache-2.0", 7, 0, 55), (5, "Apache-2.0", 8, 0, 46), (5, "Apache-2.0", 8, 50, 96)]
    assert licenses.scan(empty).count() == 0


def found_licenses(spark, texts):
    """Licences found in each text."""
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = defaultdict(set)
    for r in licenses.scan(df).collect():
        found[r["doc_id"]].add(r["license"])
    return [found[i] for i in range(len(texts))]


def test_licenses_that_differ_in_a_word(spark):
    work = "This work is licensed under"
    expected = {
        f"{work} the GNU General Public License, version 3.": {"GPL-3.0"},
        f"{work} a Creative Commons Attribution-ShareAlike 4.0 International License.": {"CC-BY-SA-4.0"},
        f"{work} a Creative Commons Attribution 4.0 International License.": {"CC-BY-4.0"},
        "Licensed under the Apache License, Version 2": {"Apache-2.0"},
        "Released under the Ruby License.": set(),
    }
    assert found_licenses(spark, expected) == list(expected.values())
    others = {"GPL-2.0": "General Public License, version 2", "LGPL-3.0": "Lesser General Public License, version 3", "AGPL-3.0": "Affero General Public License, version 3"}
    assert found_licenses(spark, [f"{work} the GNU {name}." for name in others.values()]) == [{name} for name in others]


def test_every_notice_gives_its_own_licence(spark):
    assert {"ISC", "CC0-1.0", "Unlicense", "EPL-2.0", "CC-BY-3.0", "CC-BY-NC-SA-2.5", "LGPL-2.1"} <= {name for name, _ in licenses.NOTICES}
    assert found_licenses(spark, [f"Intro. {text} Outro." for _, text in licenses.NOTICES]) == [{name} for name, _ in licenses.NOTICES]


def test_short_notices_with_a_changed_word(spark):
    """The texts have different word triples of the notice left."""
    texts = ["Distributed under the MIT License", "Released with the MIT License", "Released under the MIT Licence"]
    assert found_licenses(spark, texts) == [{"MIT"}] * 3


def test_alignment_finds_every_exact_notice():
    index = licenses.build_index([text for _, text in licenses.NOTICES])
    for number, ids in enumerate(index.notices):
        codes = licenses.gram_codes(ids, len(index.vocabulary) + 1)
        assert np.isin(codes, index.grams).any()
        assert licenses.align(ids.tolist(), ids.tolist(), 0) == (len(ids), 0, len(ids) - 1), number


def test_language_evidence(spark, docs, empty):
    """Short made-up texts in two letter sets; host and declaration decide where the text cannot."""
    rng = random.Random(9)
    say = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(12))
    made = [(i, say("aeiourst") if i % 2 else say("bkgzwxyv"), "en" if i % 2 else "pl-PL", "x.com" if i % 2 else "y.pl", None) for i in range(400)]
    made += [(1000, "7", "en", "x.com", None), (1001, say("aeiourst"), None, None, None), (1002, "o k", "pl", "z.pl", None), (1003, "o k", "en", "x.com", None), (1004, None, "en", "x.com", None)]
    got = {r["doc_id"]: r for r in language.identify_documents(spark.createDataFrame(made, SCHEMA)).collect()}
    assert all(got[i]["language"] == ("en" if i % 2 else "pl") for i in range(400))
    assert got[1000]["language"] is None and not got[1000]["language_kept"] and not got[1004]["language_kept"]
    assert (got[1001]["language"], got[1002]["language"], got[1003]["language"]) == ("en", "pl", "en")
    assert language.identify_documents(docs).count() == docs.count()
    assert language.identify_documents(empty).count() == 0
    assert language.keep_identified(docs).columns == docs.columns


def test_texts_in_no_known_language(spark):
    """Made-up texts in two letter sets that rows declare, and in others that none does."""
    rng = random.Random(12)
    say = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(20))
    known = [(i, say("aeiourst") if i % 2 else say("bkgzwxyv"), ("en" if i % 2 else "pl") if i < 300 else None, "x.com", None) for i in range(400)]
    strange = [(i, say("abcdefghijklmnopqrstuvwxyz" if i % 2 else "cdfhjlmnpq"), None, "x.com", None) for i in range(400, 440)]
    kept = language.keep_identified(spark.createDataFrame(known + strange, SCHEMA)).collect()
    assert sorted(r["doc_id"] for r in kept) == list(range(400))


def test_tokenizer_folder_is_a_parameter():
    folder = os.environ["TOKENIZER_DIR"]
    assert tokenizer_file(folder, "byte_bpe_50k.tiktoken") == tokenizer_file(None, "byte_bpe_50k.tiktoken")


def test_alignment_matches_whole_texts(docs, rows, empty, monkeypatch):
    import sentencepiece
    from tokenizers import Tokenizer

    files = tokenizer_file(None, "byte_bpe_50k.json"), tokenizer_file(None, "piece_bpe_32k.model")
    tools = alignment.Aligner(*files)
    a_bytes = {i: raw for raw, i in tools.fast._mergeable_ranks.items()}
    first = Tokenizer.from_buffer(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor()
    second.LoadFromSerializedProto(files[1])
    told, held = [], Counter()
    for doc_id, text, *_ in rows:
        groups, raw = [], (" " + (text or "")).encode()
        if text:
            a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
            if b"".join(a_bytes[i] for i in a) == b"".join(tools.b_bytes[i] for i in b) == raw:
                ends = [np.cumsum([0, *(len(of[i]) for i in ids)]).tolist() for of, ids in ((a_bytes, a), (tools.b_bytes, b))]
                cuts = sorted(set(ends[0]) & set(ends[1]))
                places = [{end: i for i, end in enumerate(e)} for e in ends]
                groups = [(a[places[0][x] : places[0][y]], b[places[1][x] : places[1][y]]) for x, y in zip(cuts, cuts[1:], strict=False)]
        links = Counter((x, y) for own, other in groups for x in own for y in other)
        held.update(links.keys())
        told.append((doc_id, groups, links))
    highest = defaultdict(int)
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    expected = []
    for doc_id, groups, links in told:
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        best = sum(n for pair, n in links.items() if held[pair] == highest[pair[0]])
        total = sum(n * held[pair] for pair, n in links.items())
        sizes = [sum(len(g[i]) for g in groups) for i in (0, 1)]
        expected.append((doc_id, *sizes, len(groups), links.total(), best, total, hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    monkeypatch.setattr(alignment, "BLOCK_CHARS", 5_000)
    monkeypatch.setattr(alignment, "MOST_MERGED", 3)
    same(alignment.align_documents(docs, *files).collect(), expected)
    assert alignment.align_documents(empty, *files).count() == 0


def test_spelling_variants_match_brute_force(spark, monkeypatch):
    """Invented words, many of them one letter from another."""
    rng = random.Random(5)
    letters = "abcé"
    words = {"".join(rng.choice(letters) for _ in range(rng.choice([7, 8, 9, 12]))) for _ in range(300)}
    for word in sorted(words)[:150]:
        at = rng.randrange(len(word))
        words |= {w for w in (word[:at] + word[at + 1 :], word[:at] + "b" + word[at:], word[:at] + "c" + word[at + 1 :]) if len(w) >= 7}
    words |= {"x" * 300, "x" * 301}
    counts = {word: 2 * 10 ** rng.randrange(4) + rng.randrange(2) for word in sorted(words)}

    def apart(a, b):
        if abs(len(a) - len(b)) > 1 or a == b:
            return False
        start = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
        return a[start + (len(a) >= len(b)) :] == b[start + (len(b) >= len(a)) :]

    near = {w: [v for v in counts if apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    expected = [(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()]
    monkeypatch.setattr(spelling, "ASKED", 40)
    monkeypatch.setattr(spelling, "INDEXED", 64)
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    same(spelling.group_variants(table).collect(), expected)
    assert form and spelling.group_variants(table.limit(0)).count() == 0


def test_words_with_common_beginnings_and_endings_meet_few_others(spark):
    """Invented words that all share four letters in front and three at the end."""
    rng = random.Random(8)
    words = sorted({"over" + "".join(rng.choice("abcdefghijklmnop") for _ in range(5)) + "ing" for _ in range(3000)})
    table = spark.createDataFrame([(word.encode(), 2) for word in words], "word binary, n long")
    groups = Counter(bytes(row.hole) for row in spelling.opened(table).collect())
    assert groups.total() == 6 * len(words)
    assert sum(n * n for n in groups.values()) < 100 * groups.total()


def test_word_counts(docs, rows, empty):
    import re

    expected = Counter(run for _, text, *_ in rows for run in re.findall("[a-z\u00c0-\u00ff]+", (text or "").encode().lower().decode()) if len(run) >= 7)
    same(spelling.word_counts(docs).collect(), [(w, n) for w, n in expected.items() if n > 1])
    assert spelling.word_counts(empty).count() == 0


def test_text_model_matches_a_plain_trie(docs, rows, empty, monkeypatch):
    from math import log10

    monkeypatch.setattr(text_model, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(text_model, "PART_BYTES", 30_000)
    monkeypatch.setattr(text_model, "SLICE", 1_000)
    follow = defaultdict(Counter)
    counts = Counter()

    def stream(text):
        return b" ".join((text or "").encode().lower().split()) + b"\n"

    for doc_id, text, *_ in rows:
        if doc_id is not None and doc_id % 3:
            raw = b"\n" * 5 + stream(text)
            counts.update([*stream(text).split(), b""])
            for i in range(5, len(raw)):
                for order in range(6):
                    follow[raw[i - order : i]][raw[i]] += 1

    def score(context, byte):
        total, excluded = 0.0, set()
        for order in range(5, -1, -1):
            seen = {b: n for b, n in follow.get(context[5 - order :], {}).items() if b not in excluded}
            if not seen:
                continue
            if byte in seen:
                return total + log10((2 * seen[byte] - 1) / (2 * sum(seen.values())))
            total += log10(len(seen) / (2 * sum(seen.values())))
            excluded |= set(seen)
        return total - log10(256 - len(excluded))

    n, kinds = counts.total(), len(counts)
    got = text_model.score_documents(docs, docs["doc_id"] % 3 != 0).collect()
    key = lambda r: (r[0] is None, r[0], r[2])
    expected = []
    for doc_id, text, *_ in rows:
        raw, own = b"\n" * 5 + stream(text), [*stream(text).split(), b""]
        base = sum(log10((counts[w] + 1) / (n + kinds + 1)) for w in own)
        total = sum(score(raw[i - 5 : i], raw[i]) for i in range(5, len(raw)))
        expected.append((doc_id, bool(doc_id is not None and doc_id % 3), len(own), sum(w in counts for w in own), n, base, total))
    for mine, other in zip(sorted(got, key=key), sorted(expected, key=key), strict=True):
        assert tuple(mine)[:5] == other[:5] and np.allclose(tuple(mine)[5:], other[5:], rtol=1e-5)
    assert abs(sum(10 ** score(b"\n" * 5, b) for b in range(256)) - 1) < 1e-9
    assert text_model.score_documents(empty, empty["doc_id"] % 3 != 0).count() == 0


def test_pipeline_stages_keep_columns_of_any_name(spark, docs):
    clashing = docs.selectExpr("*", "'x' AS language", "1 AS record", "2 AS language_kept")
    kept = language.keep_identified(clashing)
    assert kept.columns == clashing.columns
    assert {tuple(r)[-3:] for r in kept.collect()} == {("x", 1, 2)}
