"""Hash trees: states, roots, proofs and folded roots against a plain version in hashlib."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest

from propensa.llm import manifest, queries
from propensa.llm.hash_states import START, absorb, finish, from_text, to_bytes

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, place int, digest string, _row int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes, at, fanout):
    """Root and siblings on the way from ``at``."""
    siblings = []
    while len(nodes) > 1:
        first = at - at % fanout
        siblings += [n for k, n in enumerate(nodes[first : first + fanout], first) if k != at]
        nodes, at = [sha(*nodes[k : k + fanout]) for k in range(0, len(nodes), fanout)], at // fanout
    return nodes[0], siblings


def expected(rows, fanout):
    """Plain version over (doc_id, lang, leaf, current)."""
    langs = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = [sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for g in langs]
    subroots = [climb([r[2] for r in tree], 0, fanout)[0] for tree in trees]
    out = []
    for k, tree in enumerate(trees):
        for at, r in enumerate(tree):
            leaves = [x[2] for x in tree]
            root, upper = climb(subroots, k, fanout)
            proof = climb(leaves, at, fanout)[1] + upper
            folded = climb(leaves[:at] + [r[3]] + leaves[at + 1 :], at, fanout)[0]
            out.append((r[0], r[2], subroots[k], root, sha(*proof), climb(subroots[:k] + [folded] + subroots[k + 1 :], k, fanout)[0]))
    return sorted(out, key=repr)


def test_states_give_the_digests_of_hashlib():
    texts = [[sha(str(i), str(j)) for j in range(3)] for i in range(5)]
    state = START
    for j in range(3):
        state = absorb(state, from_text("".join(t[j] for t in texts).encode()))
    assert [d.decode() for d in to_bytes(finish(state, 3))] == [sha(*t) for t in texts]
    assert to_bytes(finish(START, 0))[0].decode() == sha()
    mixed = finish(np.repeat(START, 1, 1), np.array([0]))
    assert to_bytes(mixed)[0].decode() == sha()


@pytest.mark.parametrize("levels,fanout", [(2, 2), (1, 3), (12, 2)])
def test_manifest_equals_a_plain_tree(spark, levels, fanout):
    langs = ["en"] * 21 + ["de"] * 9 + [None] * 4 + ["é", "zz", "zz", ""]
    rows = [(i * 7 % 38, g, leaf_of(i), leaf_of(i, 1) if i % 5 == 0 else leaf_of(i)) for i, g in enumerate(langs)] + [(None, "en", leaf_of("n"), leaf_of("n"))] * 2
    df = spark.createDataFrame([(*r[:3], r[3] if r[3] != r[2] else None, 5, "t") for r in rows], "doc_id long, lang string, leaf string, current string, place int, tree string").repartition(4)
    got = manifest.verify(df, "lang", "doc_id", levels, fanout)
    assert sorted(map(tuple, got.collect()), key=repr) == expected(rows, fanout)


def test_documents_are_proven_and_changes_are_found(spark, tmp_path):
    rows = [(i, None if i % 9 == 0 else "web", "en" if i % 3 else "fr", None if i % 4 == 0 else i, None if i % 11 == 0 else "é" * (i % 5), "x", 1, "d", 2) for i in range(60)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    plain = []
    for r in rows:
        source, lang, n, text = r[1:5]
        off = n is not None and zlib.crc32(str(r[0]).encode()) % 7 == 0
        plain.append((r[0], lang, leaf_of(r[0], source, lang, n, text), leaf_of(r[0], source, lang, n + off if n is not None else n, text)))
    got = queries.verify_manifest(spark, str(tmp_path)).collect()
    assert sorted((tuple(r)[:6] for r in got), key=repr) == expected(plain, 2)
    assert {r.doc_id for r in got if not r.verified} == {p[0] for p in plain if p[2] != p[3]} != set()


def test_one_row_and_no_rows(spark):
    schema = "doc_id long, lang string, leaf string, current string"
    lone = manifest.verify(spark.createDataFrame([(1, None, leaf_of(1), None)], schema), "lang", "doc_id").collect()
    assert [tuple(r) for r in lone] == [(1, leaf_of(1), leaf_of(1), leaf_of(1), sha(), leaf_of(1))]
    assert manifest.verify(spark.createDataFrame([], schema), "lang", "doc_id").count() == 0
