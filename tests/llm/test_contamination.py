"""Planted benchmark items are found, re-parameterised ones included, and
clean documents aren't. All texts are made up."""

from __future__ import annotations

import random

from wxframe.llm import contamination


def plain_windows(text: str) -> list[tuple]:
    words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def test_planted_items(spark):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdefghijklmno", k=rng.randint(3, 7))) for _ in range(500)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n)) + "."
    question = "A train leaves the town of {0} at {1} km/h and after {2} hours meets {3} who walks {2} hours more; how far is {0} from there?"
    items = [(i, prose(30)) for i in range(12)] + [(50, question.format("Arden", 80, 3, "Maria")), (51, "too short"), (52, None), (None, prose(9)), (0, None)]
    items[-1] = items[0]  # a repeated row
    rows = [(i, prose(200)) for i in range(60)]
    rows += [(100 + i, prose(60) + "\n" + items[i][1].upper() + " " + prose(60)) for i in range(12)]
    changed = items[3][1].split()
    changed[10] = "other"
    rows.append((150, prose(50) + " " + " ".join(changed)))
    rows.append((151, prose(50) + " " + " ".join(changed[:14])))  # under half of it
    rows.append((160, prose(5) + " " + question.format("Berlin", 95, 7, "Ahmed") + " " + prose(5)))
    broken = "A train leaves the town of Berlin at 95 km/h and after 7 hours meets Ahmed who walks 9 hours more; how far is Oslo from there?"
    rows.append((161, prose(5) + " " + broken))
    rows += [(170, None), (171, ""), (172, "word " * 60_000), (173, "1 2 3 4 5 6 7 8 9 " * 500), (100, rows[60][1]), (None, items[0][1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, id int")
    got = sorted((r.doc_id, r.item_id) for r in contamination.find_items(docs, bench).collect())
    windows = {i: plain_windows(t) for i, t in items if t and i is not None and i < 50}
    want = {(d, i) for d, t in rows if d is not None for i, w in windows.items() if len(set(w) & set(plain_windows(t or ""))) >= 0.8 * len(set(w))}
    assert got == sorted(want | {(160, 50)}) and len(want) == 13
    assert contamination.find_items(docs.limit(0), bench).collect() == []
    assert contamination.find_items(docs, bench.limit(0)).collect() == []


APPLES = "{0} has {2} apples. {0} buys {3} more apples. {1} takes {4} apples. How many apples does {0} have left?"


def found(spark, docs: list[str], items: list[str]) -> list[tuple]:
    rows = contamination.find_items(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    return sorted((r.doc_id, r.item_id) for r in rows.collect())


def test_names_anywhere_and_in_any_case(spark):
    other = "Some text before it. " + APPLES.format("Sam", "Lily", 4, 6, 1) + " And after."
    mixed = "Sam has 4 apples. Lily buys 6 more apples. Omar takes 1 apples. How many apples does Nina have left?"
    docs = [other, other.lower(), other.upper(), mixed, "Paris is the capital of France.", "What is the capital of the whole region?"]
    assert found(spark, docs, [APPLES.format("Tom", "Anna", 3, 5, 2), "What is the capital of France?"]) == [(0, 0), (1, 0), (2, 0)]


def test_versions_side_by_side(spark):
    one, two = APPLES.format("Sam", "Lily", 4, 6, 1), APPLES.format("Omar", "Nina", 7, 9, 8)
    mixed = "Sam has 4 apples. Lily buys 6 more apples. Omar takes 1 apples. How many apples does Nina have left?"
    gap = " ".join(f"word{chr(97 + i % 26)}" for i in range(60))
    docs = [" ".join(["so"] * k + [one, two]) for k in range(0, 40, 3)] + [f"{one} {gap} {mixed}", f"{mixed} {gap} {mixed}"]
    assert found(spark, docs, [APPLES.format("Tom", "Anna", 3, 5, 2)]) == [(i, 0) for i in range(len(docs) - 1)]


def test_short_items_and_scripts_without_spaces(spark):
    items = ["Who wrote Hamlet?", "What is 3 + 4?", "小明有3个苹果,又买了5个苹果。他现在有几个苹果?", "水的化学式", "?"]
    docs = ["Quiz: who wrote hamlet? Nobody knows.", "Who wrote Faust?", "So what is 3 + 4?", "So what is 3 + 5?", "问题:小明有4个苹果,又买了6个苹果。他现在有几个苹果?请回答", "请写出水的化学式。", "今天天气很好,我们去公园。"]
    assert found(spark, docs, items) == [(0, 0), (2, 1), (4, 2), (5, 3)]


def test_items_made_of_numbers(spark):
    rng = random.Random(5)
    numbers = lambda n: " ".join(str(rng.randint(1, 999)) for _ in range(n))
    items = [f"Sort these numbers: {numbers(20)}" for _ in range(20)]
    docs = [f"Rainfall by month: {numbers(40)}"] + [numbers(2000) for _ in range(20)]
    docs += [f"{numbers(300)} sort these numbers {items[k].split(': ')[1]} {numbers(300)}" for k in range(3)]
    assert found(spark, docs, items) == [(21, 0), (22, 1), (23, 2)]
