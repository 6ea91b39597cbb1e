"""Surrogates for personal data. All names, numbers, addresses and secrets here
are made up for the test."""

from __future__ import annotations

import random
import re

from wxframe.llm import pii

ENTITIES = [
    "jo.reed+x@mail.example.com", "UND.34@MAIL7.EXAMPLE.COM", "10.0.201.7", "233.254.104.120", "+1 (136) 555-7479", "+49 30 1234 5678",
    "9807915762804490", "1234-5678-9012-3456", "078-05-1120", "04dbebab91ab85687d33eeaaf9ac699e1188f962", "9233A8ECF7C5B09FE5949719B6B82BC439E9329B",
    "Mr. Ian Reed", "Mr. Reed", "Frau Meier", "Г-жа Анна Петрова", "DE89 3704 0044 0532 0130 00", "2001:db8:0:1::8a2e:7334", "fe80:0:0:0:202:b3ff:fe1e:8329", "00:1b:44:11:3a:b7", "(212) 555-0147", "646-555-0199",
]


def test_replacements(spark):
    rng = random.Random(1)
    rows = []
    for i in range(80):
        parts = [f"word{rng.choice('abc')} v2.0, 1999." for _ in range(5)]
        for e in rng.choices(ENTITIES, k=rng.randint(0, 4)):
            parts.insert(rng.randrange(len(parts)), e)
        rows.append((i, " ".join(parts)))
    rows += [(100, None), (101, ""), (102, "clean text, no data"), (103, " ".join(ENTITIES) + " plain" * 50_000), (None, "at 10.0.201.7"), (0, rows[0][1])]
    docs = spark.createDataFrame([(*r, "keep", 5) for r in rows], "doc_id long, text string, value string, attempt int")
    out = pii.anonymise(docs, "key")
    assert out.columns == docs.columns
    got = {(r.doc_id, r.text) for r in out.collect()}
    text = dict(got)
    assert text[100] is None and text[101] == "" and text[102] == "clean text, no data" and out.count() == len(rows)
    assert not any(e in (t or "") for _, t in got for e in ENTITIES)
    new = re.findall(pii._EMAIL, text[103])
    assert len(new) == 2 and new[0].endswith(".com") and new[1].endswith(".COM") and new[1].isupper()
    line = text[103][: text[103].index(" plain")]
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4} \+49 \d\d \d{4} \d{4} \d{16} \d{4}-\d{4}-\d{4}-\d{4} \d{3}-\d\d-\d{4} [0-9a-f]{40} [0-9A-F]{40} Mr\. ", line)
    given, surname, alone = re.search(r"Mr\. (\w+) (\w+) Mr\. (\w+) Frau", line).groups()
    assert surname == alone and given.endswith(tuple(pii._ENDINGS["latin"]["m"]))
    assert re.search(r"Г-жа (\w+) [А-Я][а-я]+", line)[1].endswith(tuple(pii._ENDINGS["cyrillic"]["f"]))
    for i, before in rows[:80]:  # everything between entities is untouched, equal entities stay equal
        known = sorted(ENTITIES, key=len, reverse=True)
        pattern = "(.+?)".join(map(re.escape, re.split("|".join(map(re.escape, known)), before)))
        assert re.fullmatch(pattern, text[i], re.S)


# Texts with made-up people, each word of whose names stands in braces.
PEOPLE = [
    "Mr {McDonald} and Mr {O'Brien} met Mrs {Smith}-{Jones}.", "Mr {Ian} {Reed} came; later {Reed} left and {Ian} {Reed} wrote. {REED}'s reeds stayed.",
    "Dr {Anna} {Moor}, Prof {Karl} {Lind} and Prof. Dr. {Eva} {Lind}", "Mr {J.} {Stone} (also {J.} {Stone}), Mr. {Ian} van {Reed}, Frau {Maria} von der {Heide}",
    "Г-н {Иван} {Петров} и {Петров}; the {Petrov} case of Mr {Petrov}", "Mr Miss and the Dr say a::b std::string at 12:30:45",
]


def test_names_everywhere(spark):
    texts = [re.sub("[{}]", "", t) for t in PEOPLE] + [f"Mr {g} Reed" for g in sorted({f"{a}{b}" for a in "ABCDEF" for b in ("lan", "ob", "ric", "eo", "udo", "xel")})] + ["Mr Reed"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in pii.anonymise(docs, "key").collect()}
    new: dict[str, str] = {}
    for i, marked in enumerate(PEOPLE):
        words = re.findall(r"\{(.+?)\}", marked)
        pattern = r"([\w.]+)".join(re.escape(p) for p in re.split(r"\{.+?\}", marked))
        found = re.fullmatch(pattern, got[i])
        assert found, (marked, got[i])
        for word, drawn in zip(words, found.groups(), strict=True):
            assert drawn.lower() != word.lower() and drawn.isupper() == word.isupper()
            assert new.setdefault(word.lower(), drawn.lower()) == drawn.lower()
    assert len(set(new.values())) == len(new)
    people = [got[i].split() for i in range(len(PEOPLE), len(texts))]
    assert {p[-1] for p in people} == {new["reed"].capitalize()} and len({tuple(p) for p in people}) == 37


def test_distinct_values_stay_distinct(spark):
    rng = random.Random(2)
    values = {f"{a}.{b}.0.{c}" for a in range(1, 9) for b in range(9) for c in range(9)} | {f"Mr. {''.join(rng.choices('AB'))}{''.join(rng.choices('ab', k=8))}" for _ in range(300)}
    values |= {f"{c}@{d}.bc" for c in "abcdefghijklmnopqrst" for d in "xyz"}  # few such addresses exist: first draws collide
    docs = spark.createDataFrame([(*r, 1, "x") for r in enumerate(sorted(values))], "doc_id long, text string, _id int, `_a.b` string")
    assert pii.redrawn(docs, "key").count() > 0
    out = pii.anonymise(docs, "key")
    assert out.columns == docs.columns
    got = [r.text for r in out.collect()]
    assert len(set(got)) == len(values) and not set(got) & values
    assert pii.anonymise(docs.limit(0), "key").collect() == []
