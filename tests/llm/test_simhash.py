"""SimHash near-duplicates against a bit-by-bit, all-pairs version."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from wxframe.llm import simhash


def plain_fingerprint(text: str | None, k: int = 3) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\r\x0b\x0c":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids: list[int], values: list[int], distance: int) -> dict[int, int]:
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i, v in zip(ids, values, strict=True):
            for j, w in zip(ids, values, strict=True):
                if bin(v ^ w).count("1") <= distance and group[j] < group[i]:
                    group[i] = group[j]
                    changed = True
    return group


def test_documents_match_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(50)]
    base = [" ".join(rng.choices(vocabulary, k=400)) for _ in range(6)]
    rows = [(i, t) for i, t in enumerate(base)]
    for i in range(60):  # near copies: one word changed
        words = base[i % 6].split()
        words[rng.randrange(len(words))] = "changed"
        rows.append((100 + i, " ".join(words)))
    # odd rows: NULL, empty, white space, one word, upper case, other alphabets, a very long text, a repeated row
    rows += [(200, None), (201, ""), (202, " \t\n"), (203, "One"), (204, "ONE"), (205, "Élan vital été"), (206, "long text " * 40_000), (203, "One")]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, fingerprint int, component int")
    got = simhash.near_duplicates(docs).select("doc_id", simhash.hex_digits("fingerprint"), "component").collect()
    values = [plain_fingerprint(t) for _, t in rows]
    want = plain_components([i for i, _ in rows], values, 3)
    assert sorted(map(tuple, got)) == sorted((i, f"{v:016x}", want[i]) for (i, _), v in zip(rows, values, strict=True))
    assert len(set(want.values())) < len(rows) - 20


def test_dense_group_keeps_its_components(spark):
    rng = np.random.default_rng(3)
    centre = 0x0123456789ABCDEF
    values = {centre} | {centre ^ sum(1 << int(b) for b in rng.choice(24, size=rng.integers(1, 7), replace=False)) for _ in range(6000)}
    values |= {int(v) for v in rng.integers(0, 2**63, 300)}
    values = sorted(values)
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = [tuple(r) for r in simhash.near_links(df, 3).collect()]
    assert all(bin(a ^ b).count("1") <= 3 for a, b in links)
    assert len(links) < 60 * len(values)
    groups = simhash.connected_components(spark.createDataFrame(links, "a long, b long"))
    got = {r.node: r.component for r in groups.collect()}
    arr, want = np.array(values), {v: v for v in values}
    order = list(range(len(values)))
    seen: set[int] = set()
    for start in order:
        if start in seen:
            continue
        stack, members = [start], []
        seen.add(start)
        while stack:
            at = stack.pop()
            members.append(at)
            for j in np.flatnonzero(np.bitwise_count(arr ^ arr[at]) <= 3).tolist():
                if j not in seen:
                    seen.add(j)
                    stack.append(j)
        for m in members:
            want[values[m]] = values[min(members)]
    assert {v: got.get(v, v) for v in values} == want


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
