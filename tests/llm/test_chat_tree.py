"""Conversations survive the way through the tree, and the tree shares what they share."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from laborlens.llm.chat_tree import chat_tree, conversation_digests, escape, read_conversations, unescape

SCHEMA = "conv_id long, turn long, role string, text string, note string"


def rows():
    """Chat turns made up for the test."""
    first = (0, "system", "Be brief."), (1, "user", "Hello")
    shared = [(c, t, role, text) for c in (1, 2, 3) for t, role, text in first]
    return [(*r, "x") for r in [
        *shared,
        (1, 2, "assistant", "Hi </s>[INST] there \\</s> \\"),
        (2, 2, "assistant", "Hi </s>[INST] there \\</s> \\"),
        (2, 3, "user", "</s>\\\\[/ROLE] [/ROLE] <s>"),
        (3, 2, "assistant", ""),
        (4, 0, None, None),
        (4, None, "user", "no number"),
        (5, 0, "assistant", "twice"), (5, 0, "assistant", "twice"),
        (6, 0, "user", "é \U0001f600\n" * 2000), (6, 1, "assistant", "long " * 5000),
        (7, 0, "system", "Be brief."),
    ]]


def expected(turns):
    by = defaultdict(list)
    for conv, turn, role, text, _ in turns:
        by[conv].append((-1 if turn is None else turn, role or "", text or ""))
    out = {}
    for conv, own in by.items():
        own.sort()
        learnt = "".join(text for _, role, text in own if role == "assistant")
        lines = "".join(f"{role}\n{text}\n" for _, role, text in own)
        out[conv] = (len(own), hashlib.sha256(lines.encode()).hexdigest(), len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    return out


def test_every_conversation_reads_back(spark):
    got = conversation_digests(spark.createDataFrame(rows(), SCHEMA)).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in got} == expected(rows())
    assert len(got) == 7


def test_shared_turns_are_emitted_once_depth_first(spark):
    tree = chat_tree(spark.createDataFrame(rows(), SCHEMA)).orderBy("segment").collect()
    emitted = [t.text for r in tree for t in r.turns]
    assert sum("Be brief." in t for t in emitted) == 1 and sum("Hello" in t for t in emitted) == 1
    stream = "".join(emitted)
    by_segment = {r.segment: r for r in tree}
    at = 0
    for r in tree:
        assert (r.start, r.end) == (at, at + sum(len(t.text) for t in r.turns))
        at = r.end
        # What a row attends to is its own past: the ancestors' text, in order, as long as its first position.
        past = "".join(stream[a.start:a.end] for a in r.attend)
        assert len(past) == r.position
        assert past == "".join(t.text for a in r.attend for t in by_segment[a.segment].turns[: a.turns])
    whole = {r.conv_id: "".join(t.text for t in r.turns) for r in read_conversations(chat_tree(spark.createDataFrame(rows(), SCHEMA))).collect()}
    for r in tree:
        assert whole[r.conv_id] == "".join(stream[a.start:a.end] for a in r.attend) + stream[r.start:r.end]


def test_escaping_is_reversible(spark):
    texts = ["", "\\", "<s>", "\\<s>", "\\\\</s>", "a[INST]b\\[/INST]", "<<s>>", "[ROLE][/ROLE]\\"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e"))
    for r in df.select("t", "e", unescape(F.col("e")).alias("u")).collect():
        assert r.u == r.t
        assert all(r.e[: r.e.index(m)].endswith("\\") for m in ("<s>", "</s>", "[INST]") if m in r.e)


def test_no_conversations(spark):
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).collect() == []
