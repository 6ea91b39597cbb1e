"""Licence scans against a plain version that compares every window of words."""

from __future__ import annotations

import random
import re

from wxframe.llm import licenses

TEMPLATES = licenses.PHRASES + licenses.NOTICES + licenses.WHOLE_TEXTS


def plain(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    places, base, labels, score = [], set(), set(), 0.0
    for t in TEMPLATES:
        own = t.text.split()
        at = [i for i in range(len(words)) if words[i : i + len(own)] == own]
        if t in licenses.PHRASES and at:
            places += at
            base.add(t.label)
        stride = next(2**k for k in range(5, 20) if len(own) <= 2**k)
        blocks = [set(words[i : i + 2 * stride]) for i in range(0, len(words) + 1, stride)]
        best = max(len(set(own) & b) / len(set(own)) for b in blocks)
        if (at if t.phrase else best >= t.share - 1e-9):
            labels.add(t.label)
            score = max(score, best)
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), score


def test_documents(spark):
    rng = random.Random(3)
    notices = [t.text for t in licenses.PHRASES + licenses.NOTICES]
    common = ["the", "of", "License", "general", "MIT", "a", "free", "Straße", "word", "4", "0", "İstanbul"]
    rows: list = [(1, None), (2, ""), (3, "MIT\nLicense, mit-license mit license."), (4, "x " * 31 + "General Public License"), (5, "apache " * 50_000 + "license"), (3, "MIT License"), (6, "--"), (None, "mit license")]
    for i in range(150):
        words = rng.choices(common, k=rng.randint(0, 120))
        for _ in range(rng.randint(0, 3)):
            notice = rng.choice(notices).split()
            if rng.random() < 0.4:
                notice.pop(rng.randrange(len(notice)))
            words[(at := rng.randint(0, len(words))) : at] = notice
        rows.append((10 + i, " ".join(words).upper() if i % 5 == 0 and "İ" not in "".join(words) and "ß" not in "".join(words) else ", ".join(words)))
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, n_words int, word string")
    key = lambda r: (r[0] or 0, r[1])
    assert sorted(map(tuple, licenses.scan(docs).collect()), key=key) == sorted(((i, *plain(t)) for i, t in rows), key=key)
    assert licenses.scan(docs.limit(0)).collect() == []


def test_whole_licence_texts(spark):
    """Whole texts are found anywhere in a document, also with a tenth of their words changed."""
    rng = random.Random(4)
    rows = []
    for t in licenses.WHOLE_TEXTS:
        words = t.text.split()
        for share in (0.0, 0.1, 0.5):
            changed = [f"other{rng.randrange(99)}" if rng.random() < share else w for w in words]
            filler = rng.choices(["rain", "the", "copy", "of", "software"], k=rng.randint(0, 5_000))
            rows.append((len(rows), " ".join(filler + changed + filler)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, licenses.scan(docs, licenses.WHOLE_TEXTS).collect()))
    assert [g[6] for g in got] == ["apache", "apache", "", "bsd", "bsd", "", "mit", "mit", ""]
    assert sorted(map(tuple, licenses.scan(docs).collect())) == [(i, *plain(t)) for i, t in rows]


def test_own_folder_of_texts(spark, tmp_path):
    (tmp_path / "house.txt").write_text("Take it, use it; give it back (some day).")
    docs = spark.createDataFrame([(1, "You may take it use it and give it back some day"), (2, "take it")], "doc_id long, text string")
    assert [r["labels"] for r in sorted(licenses.scan(docs, licenses.whole_texts(tmp_path)).collect())] == ["house", ""]
