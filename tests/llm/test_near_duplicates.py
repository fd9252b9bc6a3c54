"""Near-duplicate groups against a comparison of every pair."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd

from riskhouse.llm.near_duplicates import _linked_blocks, near_duplicates, super_minhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size, percent):
    sets = {i: shingles(text, size) for i, text in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_equals_all_pairs(spark):
    draw = np.random.default_rng(5)
    rows = [(900, None), (901, ""), (902, " \n"), (903, "Two words"), (904, "two\tWORDS"), (905, "ÉÉ x"), (906, "éé x")]
    for family in range(4):
        base = [f"w{family}_{i}" for i in range(120)]
        for copy in range(30):  # from nearly equal to clearly apart
            words = list(base)
            for at in draw.integers(0, 120, copy // 3):
                words[at] = f"new{draw.integers(10**9)}"
            rows.append((family * 100 + copy, " ".join(words)))
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, node int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df, 3, 0.85).collect()}
    assert got == brute_force(rows, 3, 85)
    assert near_duplicates(df.limit(0)).count() == 0


def test_signature_estimates_similarity():
    draw = np.random.default_rng(1).integers(0, 2**63, 1000, dtype=np.uint64)
    sets = [np.sort(draw[:850]), np.sort(draw[150:]), draw[:1]]
    signatures = super_minhash(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), 250)
    assert abs((signatures[0] == signatures[1]).mean() - 0.7) < 0.1
    assert (signatures[2] < np.iinfo(np.uint64).max).all()


def test_blocks_report_one_link_per_pair_of_components():
    draw = np.random.default_rng(3).integers(0, 2**63, 2000, dtype=np.uint64)
    near = [np.sort(np.append(draw[:900], draw[900 + i])).tobytes() for i in range(80)]
    far = np.sort(draw[1000:1900]).tobytes()
    members = pd.DataFrame({"component": [1] * 40 + [41] * 40 + [99], "shingles": [*near, far]})
    links = _linked_blocks(members, members[members["component"] != 1], 85)
    assert links.to_numpy().tolist() == [[41, 1]]
