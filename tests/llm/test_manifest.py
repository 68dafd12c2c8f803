"""The manifest's hashes and proofs against a plain recursive version, on made-up rows."""

import hashlib

from pyspark.sql import functions as F

from visitflow.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, hash string, place string, steps string"


def hashed(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return hashed(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def proofs(hashes):
    """Root of a list of hashes and, per hash, its siblings as (before, after) by level."""
    if len(hashes) == 1:
        return hashes[0], [[]]
    runs = [hashes[i:i + 8] for i in range(0, len(hashes), 8)]
    root, above = proofs([hashed(*r) for r in runs])
    return root, [[("".join(r[:i]), "".join(r[i + 1:])), *up] for r, up in zip(runs, above) for i in range(len(r))]


def expected(rows):
    groups = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(r[2], []).append(r)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    below = [proofs([leaf(r) for r in groups[g]]) for g in names]
    root, above = proofs([b[0] for b in below])
    return sorted((str(r[0]), leaf(r), subroot, root, path + up)
                  for g, (subroot, paths), up in zip(names, below, above) for r, path in zip(groups[g], paths))


def check(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    leaves = docs.withColumn("leaf", manifest.leaf_hash(*[F.col(c) for c in manifest.FIELDS]))
    made = manifest.build_manifest(leaves)
    assert made.columns == [*leaves.columns, "subroot", "root", "proof"]
    got = made.withColumn("again", manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    assert all(r.again == r.root and r.place == "p" for r in got)
    found = sorted((str(r.doc_id), r.leaf, r.subroot, r.root, [(s.before, s.after) for s in r.proof]) for r in got)
    assert found == expected(rows)


def test_proofs_equal_a_recursive_version(spark):
    row = lambda i, lang, text: (i, "s", lang, len(text or ""), text, "h", "p", "x")
    rows = [row(i * 7 % 600, "en", f"text {i}") for i in range(600)] + [row(i, "ß", "A" * i) for i in range(64)]
    rows += [row(i, "fr", "x") for i in range(9)] + [row(1, "zz", "alone"), row(2, None, None), row(None, None, ""),
                                                     row(5, "en", "same id"), row(5, "en", "same id"), row(None, "en", "日本" * 9000)]
    check(spark, rows)
    check(spark, rows[:5])
    check(spark, [row(i, f"l{i}", "x") for i in range(70)])
    check(spark, rows[:1])


def test_no_rows_give_an_empty_manifest(spark):
    assert manifest.build_manifest(spark.createDataFrame([], "doc_id long, lang string, leaf string")).count() == 0


def test_changed_documents_fail_and_others_pass(spark, sf0001):
    rows = manifest.verified_documents(spark, sf0001).collect()
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    from zlib import crc32
    assert len(rows) == len(docs) and len({r.root for r in rows}) == 1
    for r in rows:
        text = docs[r.doc_id].text
        changed = crc32(str(r.doc_id).encode()) % 3 == 0 and any("A" <= c <= "Z" for c in text)
        assert r.verified is not changed and (r.folded_root == r.root) is r.verified
