"""Fingerprints and groups of near duplicates against plain computations."""

import re

import numpy as np
import pytest
import xxhash

from salestrends.llm.components import connected_components
from salestrends.llm.simhash import fingerprint_links, near_duplicate_documents_job
from salestrends.session import new_run_dir


def plain_fingerprint(text, width=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[n : n + width]) for n in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(values, radius):
    """The smallest value reachable from each value over links within the radius."""
    root = {v: v for v in values}
    changed = True
    while changed:
        best = {v: min(root[w] for w in values if (v ^ w).bit_count() <= radius) for v in values}
        changed, root = best != root, best
    return root


def test_documents_get_their_fingerprint_and_group(spark, docs):
    # A folder of tables made for this test, with one word changed in a long text.
    folder = new_run_dir(spark, "simhash-test")
    long = " ".join(f"w{n}" for n in range(3000))
    more = spark.createDataFrame([(9001, long), (9002, long.replace("w1500 ", "other ")), (9003, "A b")], "doc_id bigint, text string")
    table = docs.select("doc_id", "text").unionByName(more)
    table.write.parquet(f"{folder}/documents.parquet")
    rows = near_duplicate_documents_job(spark, folder).collect()
    prints = {}
    for row in table.collect():
        prints.setdefault(row.doc_id, set()).add(f"{plain_fingerprint(row.text):016x}")
    assert len(rows) == table.count() and all(r.fingerprint in prints[r.doc_id] for r in rows)
    group = plain_groups({int(r.fingerprint, 16) for r in rows}, 4)
    smallest = {}
    for r in rows:
        if r.doc_id is not None:
            root = group[int(r.fingerprint, 16)]
            smallest[root] = min(r.doc_id, smallest.get(root, r.doc_id))
    assert all(r.component_id == smallest.get(group[int(r.fingerprint, 16)]) for r in rows)
    assert {r.component_id for r in rows if r.doc_id in (9001, 9002)} == {9001}
    empty = new_run_dir(spark, "simhash-test")
    table.limit(0).write.parquet(f"{empty}/documents.parquet")
    assert near_duplicate_documents_job(spark, empty).count() == 0


@pytest.mark.parametrize("shard_rows", [1 << 15, 20])
def test_crowded_shards_lose_no_link(spark, shard_rows):
    # Made-up families of fingerprints that share most of their bits.
    random = np.random.default_rng(7)
    values = {int(x) for x in random.integers(0, 1 << 62, 40)}
    for base in list(values)[:6]:
        for _ in range(50):
            values.add(base ^ sum(1 << int(bit) for bit in random.choice(40, int(random.integers(1, 8)), replace=False)))
    nodes = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    links = fingerprint_links(nodes, 4, shard_rows).checkpoint()
    found = {r.node: r.root for r in connected_components(links).collect()}
    want = plain_groups(values, 4)
    assert {v: found.get(v, v) for v in values} == want and len(set(want.values())) < len(values) - 50
