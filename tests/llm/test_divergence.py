"""Source vocabularies against a plain version of the same arithmetic, on made-up rows."""

import random
import re
from collections import Counter, defaultdict

from visitflow.llm import divergence

SCHEMA = "lang string, source string, text string, value string, number string"


def plain(rows, least=3, top=200):
    counts, groups = defaultdict(Counter), defaultdict(set)
    documents = defaultdict(Counter)
    for lang, source, text, *_ in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
        groups[lang].add(source)
    found = []
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        own = {s: shares(counts[lang, s]) for s in sources}
        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s, p in own.items():
            pairs = [(sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o) for o, q in own.items() if o != s]
            terms = [((p[t] - usual[t]) ** 2 // usual[t], t) for t in kept if counts[lang, s][t] and p[t] > usual[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                items = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:limit]
                found += [(lang, s, part, item, value, i) for i, (value, item) in enumerate(items, 1)]
    return sorted(found)


def test_divergence_equals_the_plain_version(spark):
    rng = random.Random(4)
    words = [*"the of Über naïve 日本語 x" .split(), *("".join(rng.choices("abé", k=rng.randint(1, 20))) for _ in range(300)),
             "averylongwordofmorethansixteenbytes", "averylongwordofmorethansixteenletters", "z" * 3000]
    texts = [" ".join(rng.choice("-._ 7\n") + w for w in rng.choices(words, weights=[300 / i for i in range(1, len(words) + 1)],
                                                                      k=rng.randint(0, 60))) for _ in range(400)]
    rows = [(rng.choice(["en", "en", "fr", None]), rng.choice(["a", "b", "ä", "c", None]), t, "v", "n") for t in texts]
    rows += [("en", "empty", None, "v", "n"), ("fr", "digits", "12 34", "v", "n"), ("xx", "a", "once", "v", "n"),
             ("xx", "b", "", "v", "n"), ("yy", "only", "w w w", "v", "n"), *rows[:40]]
    for least, top in ((3, 200), (1, 5)):
        made = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA), least, top)
        assert made.columns == ["lang", "source", "part", "item", "value", "rank"]
        assert sorted(map(tuple, made.collect())) == plain(rows, least, top)
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_many_sources_and_small_counters(spark, monkeypatch):
    monkeypatch.setattr(divergence, "SOURCE_BLOCK", 3)
    monkeypatch.setattr(divergence, "HELD_TERMS", 1)
    rows = [("en", f"s{i % 10}", f"a b{i % 4} c{i % 7}", "v", "n") for i in range(90)]
    assert sorted(map(tuple, divergence.source_divergence(spark.createDataFrame(rows, SCHEMA)).collect())) == plain(rows)
