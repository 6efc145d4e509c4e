"""Event folding and the chat template; all chat turns are made up for the test."""

from __future__ import annotations

import random

from tessera.llm import chat

EVENTS = "conv_id long, turn long, seq long, kind string, role string, text string"


def _messages(spark, events):
    rows = chat.fold_events(spark.createDataFrame(events, EVENTS)).collect()
    return {r.conv_id: [(m.role, m.text) for m in r.messages] for r in rows}


def test_deltas_edits_and_regenerations(spark):
    events = [
        (1, 1, 1, "message", "user", "hi"),
        (1, 2, 2, "message", "assistant", ""),
        (1, 2, 3, "delta", None, "Hel"),
        (1, 2, 4, "delta", None, "lo"),
        (1, 2, 4, "delta", None, "lo"),
        (1, 2, 5, "regenerate", "assistant", None),
        (1, 2, 6, "delta", None, "Hey"),
        (1, 3, 7, "message", "user", "old question"),
        (1, 4, 8, "message", "assistant", "old answer"),
        (1, 3, 9, "edit", "user", "new question"),
        (1, 4, 10, "message", "assistant", "new answer"),
        (2, 1, 1, "message", "user", "one"),
        (2, 2, 2, "message", "assistant", "lost with the edit"),
        (2, 1, 3, "edit", "user", "two"),
        (None, 1, 1, "delta", None, None),
    ]
    random.Random(2).shuffle(events)
    assert _messages(spark, events) == {
        1: [("user", "hi"), ("assistant", "Hey"), ("user", "new question"), ("assistant", "new answer")],
        2: [("user", "two")],
        None: [("", "")],
    }


def test_template_reads_back_and_masks(spark):
    rng = random.Random(4)
    bits = ["<|im_end|>", "<|im_start|>assistant\n", "<\\|", "<\\\\|", "<", "|", "\\", "\n", "é😀", "<|nl|>", "ok "]
    text = lambda: "".join(rng.choice(bits) for _ in range(rng.randrange(12)))
    rows = [(c, t, rng.choice(["user", "assistant", "a\n<|b", None]), rng.choice([text(), None])) for c in range(60) for t in range(5)]
    rows += rows[:20]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    out = chat.render(chat.fold_events(chat.events_from_rows(df)))
    string = chat.training_string(out.segments)
    got = out.select("conv_id", string.alias("s"), chat.parse(string).alias("t"), chat.loss_text(out.segments).alias("l"))
    for r in got.collect():
        own = sorted(((t, role is not None, role or "", x is not None, x or "") for c, t, role, x in rows if c == r.conv_id))
        assert [(m.role, m.text) for m in r.t] == [(o[2], o[4]) for o in own]
        assert r.l == "".join(o[4] for o in own if o[2] == "assistant")
        assert r.s.count("<|im_start|>") == r.s.count("<|im_end|>") == len(own)


def test_no_rows(spark):
    assert _messages(spark, []) == {}
