"""Corpus operators against brute force, on small made-up rows with odd cases among them."""

import itertools
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from visitflow.llm import decontaminate, language, lattice, packing, quotes, scoring, secrets, sharding, simhash, tokenfiles
from visitflow.llm.encoding import BYTE_VOCABULARY, WORD_VOCABULARY, WordEncoder, vocabulary_path

ODD = [None, "", " ", "...", "a  b \n c", "The cat sat. " * 900, "Ünïcode ñandú  日本語 \t x", "the cat sat on the mat",
       "the cat sat on the mat", "The Cat sat on the mat", "one", "don't\n\nstop ", "x" * 5000,
       "a<|endoftext|> b", "½ 3²"]
SCHEMA = "doc_id long, text string, size string, part string, rank string, blob string, score string"


def frame(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "s", "p", "r", "b", "c") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return frame(spark, ODD)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_ids(name, text, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


def test_word_cache_gives_the_ids_of_a_plain_encode():
    letters = " \n\t.,'asBé1$\x01\x00\x1c\x85"
    rng = np.random.default_rng(0)
    texts = [t or "" for t in ODD] + ["".join(rng.choice(list(letters), rng.integers(0, 20))) for _ in range(3000)]
    for name, plain in itertools.product((WORD_VOCABULARY, BYTE_VOCABULARY), (False, True)):
        encoder = WordEncoder(vocabulary_path(name), name == BYTE_VOCABULARY, plain)
        assert [t for t, ids in zip(texts, encoder.encode(texts)) if ids != encoder._plain(t)] == []


def test_packing_places_every_id_once(odd, empty):
    rows = packing.pack_documents(odd, vocabulary_path(WORD_VOCABULARY)).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(ODD):
        assert list(itertools.chain(*[ids for _, ids in sorted(documents[i])])) == plain_ids(WORD_VOCABULARY, text, 1)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert packing.pack_documents(empty, vocabulary_path(WORD_VOCABULARY)).count() == 0


def test_packing_patterns_cover_the_histogram():
    histogram = {int(n): int(c) for n, c in zip(*np.unique(np.random.default_rng(1).integers(1, 65, 5000), return_counts=True))}
    patterns = packing.pack_histogram(histogram, 64)
    placed = Counter()
    for count, pattern in patterns:
        assert sum(n * c for n, c in pattern) <= 64
        for n, c in pattern:
            placed[n] += count * c
    assert placed == histogram
    assert sum(c for c, _ in patterns) * 64 < 1.02 * sum(n * c for n, c in histogram.items())


def test_token_files_round_trip(spark, odd, empty, tmp_path):
    tokenfiles.write_token_files(odd, str(tmp_path / "t"), vocabulary_path(BYTE_VOCABULARY))
    rows = sorted(tokenfiles.read_token_files(spark, str(tmp_path / "t")).collect())
    start = 0
    for r, text in zip(rows, ODD, strict=True):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == plain_ids(BYTE_VOCABULARY, text, 2) and (r.start, r.n_tokens) == (start, len(ids))
        start += len(ids)
    some = tokenfiles.read_token_files(spark, str(tmp_path / "t"), [3, 7]).collect()
    assert sorted(some) == [rows[3], rows[7]]
    tokenfiles.write_token_files(empty, str(tmp_path / "e"), vocabulary_path(BYTE_VOCABULARY))
    assert tokenfiles.read_token_files(spark, str(tmp_path / "e")).count() == 0


def test_secrets_once_per_content_and_rule_version(spark, empty, tmp_path):
    # Made-up credentials, for the test only.
    key, word = "AKIA" + "Q7" * 8, "deadbeef" * 3
    texts = [f"é api_key = '{word}' and {key}", "token=secret:abcdefghijklmnop", None, f"PassWord:{word}", f"PassWord:{word}"]
    ledger = str(tmp_path / "ledger")
    found = {r.doc_id: [(s["rule"], s["start"], s["end"]) for s in r.secrets]
             for r in secrets.find_secrets(frame(spark, texts), ledger=ledger).collect()}
    assert found == {0: [("assign", 2, 37), ("hex", 13, 37), ("access", 43, 63)], 1: [], 2: [],
                     3: [("assign", 0, 33), ("hex", 9, 33)], 4: [("assign", 0, 33), ("hex", 9, 33)]}
    size = lambda: spark.read.parquet(ledger).count()
    assert size() == 4 * 3  # four contents, three rules
    secrets.find_secrets(frame(spark, texts), ledger=ledger).collect()
    assert size() == 12
    newer = (secrets.RULES[0], secrets.RULES[1], secrets.SecretRule("hex", "[0-9a-f]{30,}", 0, 30, version=2))
    assert all(s["rule"] != "hex" for r in secrets.find_secrets(frame(spark, texts), ledger=ledger, rules=newer).collect()
               for s in r.secrets)
    assert size() == 16
    clean = {r.doc_id: r.text for r in secrets.redact(secrets.find_secrets(frame(spark, texts))).collect()}
    assert clean == {0: "é [secret]' and [secret]", 1: texts[1], 2: None, 3: "[secret]", 4: "[secret]"}
    assert secrets.find_secrets(empty).count() == 0


def test_scores_are_probabilities_over_all_spellings(spark, odd, empty):
    pieces = [b" ", b" a", b"a", b"b", b"ab", b" ab"]
    small = scoring.SubwordLattice(pieces, np.arange(1.0, 7), stop=0.4)
    weight = {p: np.exp(small.weight[e]) for p, e in zip(pieces, small.ends)}

    def spell(rest):
        return 1.0 if not rest else sum(w * spell(rest[len(p):]) for p, w in weight.items() if rest.startswith(p))

    words = [b"a", b"ab", b"abab", b"bba", b"ababab"]
    assert np.allclose(np.exp(small.log_probabilities(words)), [spell(b" " + w) * 0.4 / 0.6 for w in words])
    every = [bytes(w) for n in range(13) for w in itertools.product(b"ab", repeat=n)]
    assert 0.97 < np.exp(small.log_probabilities(every)).sum() <= 1 + 1e-9

    held = odd["doc_id"] % 3 == 0
    rows = scoring.score_texts(odd, held, vocabulary_path(scoring.PIECE_VOCABULARY)).collect()
    tokens = [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()) + [b"\n"] for t in ODD]
    counts = Counter(w for i, ws in enumerate(tokens) if i % 3 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    assert len(rows) == len(ODD)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert np.isclose(r.base_score, sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
        assert -np.inf < r.score < 0 and -np.inf < r.spelling_score < 0
    assert scoring.score_texts(empty, empty["doc_id"] > 0, vocabulary_path(scoring.PIECE_VOCABULARY)).count() == 0


def test_conversations_follow_quotes(spark):
    # Made-up messages: two threads, one with a nested quote, and odd rows.
    rows = [(1, 1, "user", "How do I\nsort?"), (2, 2, "assistant", "Use order.\n\n> how do i sort?"),
            (3, 3, "user", "Thanks\n\n> Use order.\n\n> > How do I\n> > sort?"), (4, 4, "user", None),
            (5, 5, "user", "How do I\nsort?"), (6, 6, "assistant", "> How do I sort?\nAgain?"), (6, 6, "assistant", "> x"),
            (7, 7, "user", "> never written"), (None, 8, "user", "x")]
    made = quotes.build_conversations(spark.createDataFrame(rows[:6] + rows[7:], "message_id long, sent long, role string, text string"))
    got = {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.text) for r in made.collect()}
    assert got == {1: (1, 0, None, "How do I\nsort?"), 2: (1, 1, 1, "Use order."), 3: (1, 2, 2, "Thanks"), 4: (4, 0, None, ""),
                   5: (5, 0, None, "How do I\nsort?"), 6: (5, 1, 5, "Again?"), 7: (7, 0, None, "")}


def test_fingerprints_and_their_groups(spark, odd, empty):
    for text in ODD:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        assert simhash.fingerprint(text) == sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
    # Fingerprints around few centres, so that many are close.
    rng = np.random.default_rng(3)
    values = [int(c) for c in rng.integers(0, 1 << 63, 5)]
    values = list({v ^ sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(0, 4)))) for v in values * 60})
    signed = np.array(values, "u8").view("i8").tolist()
    links = simhash.fingerprint_links(spark.createDataFrame(list(enumerate(signed)), "node long, fingerprint long"))
    from visitflow.llm.components import connected_components
    got = {r.node: r.component for r in connected_components(links).collect()}
    expected = np.arange(len(values))
    a, b = np.array([(i, j) for i, j in itertools.combinations(range(len(values)), 2) if (values[i] ^ values[j]).bit_count() <= 2]).T
    for _ in values:
        np.minimum.at(expected, a, expected[b])
        np.minimum.at(expected, b, expected[a])
    assert [got.get(i, i) for i in range(len(values))] == expected.tolist()
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(odd).collect()}
    assert len(groups) == len(ODD) and groups[1] == groups[2] == 0 and groups[8] == groups[9] == 7
    assert simhash.near_duplicates(empty).count() == 0


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    vectors = [(c + rng.normal(size=16) * 0.06).tolist() for c in centres for _ in range(12)]
    vectors += [vectors[0], vectors[0], None, [0.0] * 16, [float("nan")] * 16, [1.0, None], [1.0, 2.0]]
    labels = [None if i == 5 else i % 2 for i in range(len(vectors))]
    rows = [(i, v, k, "x") for i, (v, k) in enumerate(zip(vectors, labels))]
    got = {r.vec_id: r for r in lattice.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, copies string")).collect()}
    n = len(vectors) - 5
    units = np.array(vectors[:n]) / np.linalg.norm(vectors[:n], axis=1, keepdims=True)
    same = np.array([[i != j and labels[i] is not None and labels[i] == labels[j] for j in range(n)] for i in range(n)])
    linked = (units @ units.T >= 0.98) & same
    found, whole = sum(got[i].n_links for i in range(n)), linked.sum()
    assert 0.9 * whole <= found <= whole and whole > 100
    assert all(got[i].n_links <= linked[i].sum() for i in range(n))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in [5, *range(n, n + 5)])


def test_leaks_within_the_edit_budget(spark, odd, empty):
    assert decontaminate.best_match("kitten", "a sitting cat") == (2, 8)
    item = "which of the seven green lamps was lit before the old tower fell"
    docs = frame(spark, [f"x {item.upper()} y", f"so {item.replace('green', 'groen')[1:]}", item.replace("seven green lamps", "two"),
                         None, ""])
    tests = spark.createDataFrame([(7, item), (8, None), (9, "--"), (10, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.edits, r.start) for r in decontaminate.benchmark_matches(docs, tests).collect()}
    assert {x[:3] for x in got} == {(0, 7, 0), (1, 7, 2)} and (0, 7, 0, 2) in got
    assert sorted(r.doc_id for r in decontaminate.without_leaks(docs, tests).collect()) == [2, 3, 4]
    assert decontaminate.benchmark_matches(empty, tests).count() == 0
    assert decontaminate.benchmark_matches(odd, tests.where("false")).count() == 0


def test_gradients_and_languages(spark, odd, empty):
    model = language.ByteTagger(["a", "b"], units=3)
    codes, labels = np.random.default_rng(0).integers(97, 100, (6, 4)).astype(np.uint8), np.array([0, 1, 1, 0])
    loss = lambda: -np.log(model.position_probabilities(codes)[:, labels, np.arange(4)]).mean()
    for name, gradient in model.gradients(codes, labels).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        model.weights[name][at] += 0.01
        higher = loss()
        model.weights[name][at] -= 0.02
        assert np.isclose((higher - loss()) / 0.02, gradient[at], rtol=0.05, atol=1e-4)
        model.weights[name][at] += 0.01
    untrained = language.identify_languages(odd, language.fit_language_model(empty, "part")).collect()
    assert {(r.lang_pred, r.score) for r in untrained} == {("und", 0.0)} and len(untrained) == len(ODD)
    unread = language.identify_languages(odd, model).where("lang_pred = 'und'").collect()
    assert sorted(r.doc_id for r in unread) == [0, 1, 2, 3, len(ODD) - 1]


def test_language_accuracy_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, sf001).where("held_out").join(docs, "doc_id").where("lang IS NOT NULL").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.97 * len(found) > 100


def test_shards_are_contiguous_and_balanced(spark, odd, empty, tmp_path):
    docs = frame(spark, [None, *("y" * (i * 37 % 200) for i in range(999))])
    rows = sorted(sharding.assign_shards(docs, 7).collect())
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    sizes = Counter()
    for shard, same in itertools.groupby(rows, lambda r: r.shard):
        same = list(same)
        sizes[shard] = sum(r.size for r in same)
        assert [r.slot for r in same] == list(range(len(same)))
    assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 2 * 208
    assert rows[1].size == 8 and rows[2].text_crc32 == zlib.crc32(b"y" * 37)
    rows = [(i, t, "s", "p", "r", "b", "c") for i, t in zip([1, 1, None, None, 1, 2], ["x", "x", "x", None, "y", "z"])]
    written = sharding.write_shards(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "shards"), 3)
    assert Counter(map(tuple, written.select("doc_id", "text", "size", "part", "rank", "blob", "score").collect())) == Counter(rows)
    assert sharding.assign_shards(empty).count() == 0


def test_pipeline_takes_the_small_corpus(spark, sf0001):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, sf0001)
    kept = packed.select("doc_id").distinct().count()
    assert 0.7 * spark.read.parquet(f"{sf0001}/documents.parquet").count() < kept


def test_unlabelled_documents_with_a_letter_stay(spark, odd):
    import corpus_pipeline

    kept = corpus_pipeline.keep_known_languages(spark, odd.selectExpr("*", "string(null) AS lang"), "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(4, len(ODD) - 1))


def test_unlike_texts_stay_without_ids_of_their_own(spark):
    import corpus_pipeline

    one, two, three, four = (" ".join(f"{c}{i}" for i in range(50)) for c in "abcd")
    rows = [(None, one), (None, two), (None, two), (5, three), (5, four), (3, four), (None, four), (3, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(None, one), (None, two), (5, three), (3, four)])
