"""Merkle manifests against hash trees that plain Python builds level by level."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from salescope.llm import merkle

SCHEMA = "tree string, doc_id long, source string, lang string, n_chars int, text string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[1:]))


def _tree(nodes, number):
    """Root of a list of digests, and the siblings of one of them from below upwards."""
    proof = []
    while len(nodes) > 1:
        first = number - number % 16
        proof += [n for i, n in enumerate(nodes[first : first + 16]) if first + i != number]
        nodes, number = [_hash(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)], number // 16
    return nodes[0], proof


def _expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: [leaf for _, leaf in sorted((r[1] if r[1] is not None else -1, _leaf(r)) for r in groups[s])] for s in names}
    subroots = [_tree(leaves[s], 0)[0] for s in names]
    out = []
    for k, s in enumerate(names):
        root, above = _tree(subroots, k)
        out += [(leaf, subroots[k], root, _hash(*_tree(leaves[s], i)[1], *above)) for i, leaf in enumerate(leaves[s])]
    return sorted(out)


def _proofs(docs, block_levels=merkle.BLOCK_LEVELS):
    found = merkle.prove(merkle.write_manifest(docs, block_levels=block_levels)).collect()
    return sorted((r.leaf.hex(), r.subroot.hex(), r.root.hex(), _hash(r.proof.hex()), r.folded_root.hex()) for r in found)


def _rows(sizes):
    """Invented rows; sources of given sizes, with nulls and repeated rows."""
    rng = random.Random(4)
    rows = [("clash", rng.randrange(10**6), name, rng.choice(["en", None]), rng.choice([3, None]), rng.choice(["", None, "Text é", "ab" * 500]))
            for name, size in sizes.items() for _ in range(size)]
    return [*rows, rows[0], rows[0], ("", None, None, None, None, None), ("", None, None, None, None, None)]


@pytest.mark.parametrize("block_levels", [1, 3])
def test_manifest_equals_plain_trees(spark, block_levels):
    sizes = {"big": 300, "é": 1, "": 17, "Z": 16, "a": 33} | {f"s{i}": 1 + i % 3 for i in range(20)}
    rows = _rows(sizes)
    got = _proofs(spark.createDataFrame(rows, SCHEMA).repartition(4), block_levels)
    assert [g[:4] for g in got] == _expected(rows)
    assert all(g[4] == g[2] for g in got)


def test_source_of_several_blocks(spark):
    rows = _rows({"hot": 4096 + 20, "cold": 2})
    assert [g[:4] for g in _proofs(spark.createDataFrame(rows, SCHEMA).repartition(4))] == _expected(rows)


def test_changed_rows_are_found(spark):
    docs = spark.createDataFrame(_rows({"a": 40, "b": 3}), SCHEMA).where("doc_id is not null").distinct()
    copy = merkle.leaf_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), F.lower("text"))
    found = merkle.prove(merkle.write_manifest(docs, copy))
    changed = docs.where("text <> lower(text)").count()
    assert changed and found.where("folded_root <> root").count() == changed


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 255, 257, 4096, 4097])
def test_layout_has_a_place_for_every_node(leaves):
    levels = merkle.levels_of(leaves)
    places = [merkle.address(leaves, levels, level, k) for level in range(levels) for k in range(-(-leaves // 16**level))]
    assert sorted(places) == list(range(len(places)))


def test_no_rows(spark):
    assert _proofs(spark.createDataFrame([], SCHEMA)) == []
