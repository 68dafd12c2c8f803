"""Secret spans, leaks, replies and shards against plain versions, on made-up rows; and empty tables in every stage."""

import hashlib
import random
import re
from collections import Counter

from visitflow.llm import decontaminate, lattice, quotes, secrets, sharding


def test_secret_spans_equal_a_plain_scan(spark, tmp_path):
    # Made-up credentials, for the test only.
    rng = random.Random(2)
    bits = ["password", "API_KEY", "apikey", "token", " = ", ":", "'", '"', "AKIA", "deadbeef", "0123456789abcdef", "Q7Q7Q7Q7Q7Q7Q7",
            "é", "日", "\n", " ", "x", "/+.-_"]
    texts = [None, ""] + ["".join(rng.choices(bits, k=rng.randint(1, 40))) for _ in range(500)]
    texts += texts[10:60] + ["token=" + "a1" * 100_000]
    patterns = [("assign", r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|"""
                 r"""[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
                ("access", "AKIA[A-Z0-9]+", 0, 18), ("hex", "[0-9a-f]+", 0, 16)]
    expected = {}
    for i, text in enumerate(texts):
        spans = sorted((m.start(), number, m.end(), name) for number, (name, pattern, group, least) in enumerate(patterns)
                       for m in re.finditer(pattern, text or "") if len(m[group]) >= least)
        listed = ",".join(f"{name}:{start}:{end}" for start, _, end, name in spans)
        counts = Counter(s[3] for s in spans)
        expected[i] = (counts["assign"], counts["access"], counts["hex"], hashlib.sha256(listed.encode()).hexdigest(), listed)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: tuple(r)[1:] for r in secrets.document_secrets(spark, str(tmp_path)).collect()}
    assert got == expected and sum(len(e[4]) > 0 for e in expected.values()) > 100
    # A later run with few new texts finds the same through the ledger.
    ledger = str(tmp_path / "ledger")
    secrets.find_secrets(docs.where("doc_id % 10 != 0"), ledger=ledger).count()
    again = secrets.find_secrets(docs, ledger=ledger).collect()
    assert {r.doc_id: len(r.secrets) for r in again} == {i: sum(e[:3]) for i, e in expected.items()}


def test_leaks_equal_all_distances(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 7)))
    items = [" ".join(word() for _ in range(12)) for _ in range(8)] + ["what is 17 times 23", "ab"]
    texts = []
    for _ in range(150):
        copy = list(rng.choice(items))
        for _ in range(rng.randint(0, 8) if len(copy) > 20 else rng.randint(0, 1)):
            copy[rng.randrange(len(copy))] = rng.choice(["", "x", "ab"])
        texts.append(" ".join([word(), "".join(copy), word()]))
    texts += ["drab", "ab", "what is 17 times 234", "(What is 17  times 23?)"]

    def least_edits(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            last, row = row, [i]
            for j, b in enumerate(text, 1):
                row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (a != b)))
        return min(row)

    expected = set()
    for d, text in enumerate(map(decontaminate.normalized, texts)):
        for n, item in enumerate(items):
            if len(item) < 20:
                if re.search(rf"(?<![^\W_]){re.escape(item)}(?![^\W_])", text):
                    expected.add((d, n, 0))
            elif (edits := least_edits(item, text)) <= int(len(item) * 0.08):
                expected.add((d, n, edits))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.edits) for r in decontaminate.benchmark_matches(docs, benchmark).collect()} == expected
    clean = decontaminate.without_leaks(docs, benchmark).collect()
    assert {r.doc_id for r in clean} == set(range(len(texts))) - {d for d, *_ in expected}


def test_replies_go_to_the_message_that_wrote_most_quotes(spark):
    # Made-up messages: many share a greeting, and replies quote two or three passages of one message.
    rng = random.Random(6)
    greetings, messages, parents = ["Hello", "Hi all", "Thanks!"], [], {}
    for i in range(300):
        own = [rng.choice(greetings), *(f"point {rng.randrange(400)} of {rng.randrange(3)}" for _ in range(rng.randint(0, 2)))]
        target = messages[rng.randrange(max(0, i - 40), i)][1] if i and rng.random() < 0.7 else []
        quoted = [p for p in target if rng.random() < 0.8]
        messages.append((i, own, quoted))
    for i, _, quoted in messages:
        wrote = lambda j: len({p for p in quoted if p in messages[j][1]})
        latest = {max((j for j in range(i) if p in messages[j][1]), default=None) for p in quoted} - {None}
        parents[i] = max(latest, key=lambda j: (wrote(j), j), default=None)
    rows = [(i, i, "user", "\n\n".join([f"> {q}" for q in quoted] + own)) for i, own, quoted in messages]
    schema = "message_id long, sent long, role string, text string"
    made = quotes.build_conversations(spark.createDataFrame(rows, schema)).collect()
    assert {r.message_id: r.parent_id for r in made} == parents
    assert quotes.build_conversations(spark.createDataFrame([], schema)).count() == 0


def test_shards_equal_plain_prefix_sums(spark):
    rng = random.Random(8)
    rows = [(i * 3, "é" * rng.choice([0, 1, 5, 400])) for i in range(700)]
    sizes = [8 + len(t.encode()) for _, t in rows]
    expected, before, slots = {}, 0, Counter()
    for (i, _), size in zip(rows, sizes):
        shard = min(10, (before + size - size // 2) * 11 // sum(sizes))
        expected[i] = (shard, slots[shard])
        slots[shard] += 1
        before += size
    docs = spark.createDataFrame(rng.sample(rows, len(rows)), "doc_id long, text string")
    assert {r.doc_id: (r.shard, r.slot) for r in sharding.assign_shards(docs, 11).collect()} == expected


def test_stages_take_empty_tables_and_keep_columns(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf0001}/documents.parquet").selectExpr(
        "*", "'b' AS blob", "'x' AS secrets", "'c' AS score", "'l' AS lang_pred", "'i' AS item_id", "1 AS part")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), sf0001).count() == 0, name
        if name != "packing":
            kept = stage(spark, docs, sf0001)
            assert kept.columns == docs.columns
            assert kept.select("blob", "secrets", "score", "lang_pred", "item_id", "part").distinct().collect() == [
                ("b", "x", "c", "l", "i", 1)], name
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert lattice.near_duplicate_vectors(vectors).count() == 0
