"""Conversations read back from their formatted text equal what went in."""

from __future__ import annotations

import random

from wxframe.llm import chat

# Made-up texts, full of the control strings that the template must escape.
PARTS = ["<|eot_id|>", "<\\|eot_id|>", "</s>", "[INST]", "[/INST]", "<|end_header_id|>\n\n", "<", "\\", "[", "|", "é", "🙂", "ok ", "\n", "<\\\\|", "$1"]


def test_round_trip(spark):
    rng = random.Random(8)
    rows = []
    for conv in range(120):
        for turn in range(rng.randint(1, 9)):
            text = None if rng.random() < 0.05 else "".join(rng.choices(PARTS, k=rng.randint(0, 12)))
            rows.append((conv, turn, rng.choice(["user", "assistant", "assistant", "<|odd|>", None]), text, "x"))
    rows += [(500, 0, "user", "long " * 60_000, "x"), (500, 1, "assistant", "é" * 90_000, "x")]
    rows += [(501, None, "assistant", "tie", "x"), (501, None, "assistant", "tie", "x"), (None, 0, "user", "no id", "x")]
    shuffled = rng.sample(rows, len(rows))
    df = spark.createDataFrame(shuffled, "conv_id long, turn long, role string, text string, formatted string")
    out = chat.format_conversations(df).select(
        "conv_id", "n_turns", "formatted", chat.read_turns(chat.F.col("formatted")).alias("turns"), chat.read_loss_text(chat.F.col("formatted"), chat.F.col("loss_spans")).alias("loss")
    )
    want: dict = {}
    for conv, _, role, text, _ in rows:
        want.setdefault(conv, []).append((role or "", text or ""))
    got = out.collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got} == want and len(got) == len(want)
    assert {r.conv_id: r.loss for r in got} == {c: "".join(t for r, t in turns if r == "assistant") for c, turns in want.items()}
    for r in got:
        assert r.n_turns == len(r.turns) == r.formatted.count("<|eot_id|>")
        assert "</s>" not in r.formatted and "[INST]" not in r.formatted
    assert chat.format_conversations(df.limit(0)).collect() == []
