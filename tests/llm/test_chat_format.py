"""Chat formatting: every conversation parses back to its source."""

from __future__ import annotations

import hashlib

from riskhouse.llm import chat_format, jobs

# Made-up turns: markers, escaped markers and odd roles inside the texts.
CHATS = {
    1: [("user", "Hello"), ("assistant", "Hi there")],
    2: [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")],
    3: [("user", r"[\INST] and <\/s> and [/\\INST]"), ("assistant", r"[\INST]")],
    4: [("system\nadmin", "a\nb"), ("tool [LF]", r"[\LF]"), ("", ""), ("assistant", "")],
    5: [("assistant", "first\n"), ("assistant", ""), ("user", "\n"), ("[/INST]", "x" * 50_000)],
    6: [("user", "[IN"), ("assistant", "ST]</"), ("assistant", "s>$1\\")],
}


def rows(chats):
    return [(conv, i, role, text, "extra") for conv, turns in chats.items() for i, (role, text) in enumerate(turns)]


def test_round_trip(spark):
    df = spark.createDataFrame(rows(CHATS), "conv_id long, turn int, role string, text string, source string")
    got = {r.conv_id: r for r in chat_format.format_conversations(df).collect()}
    for conv, turns in CHATS.items():
        assert [tuple(t) for t in got[conv].turns] == turns, conv
    assert not got[1].escaped and got[2].escaped and got[3].escaped
    assert got[1].formatted == "[INST]user\nHello[/INST]Hi there</s>"


def test_digests_nulls_and_repeated_turns(spark):
    made = [(1, 0, "user", None), (1, 0, "user", None), (1, None, None, "z"), (1, 2, "assistant", "é")]
    df = spark.createDataFrame(made, "conv_id long, turn int, role string, text string")
    row = jobs.chat_digests(df).collect()[0]
    assert row.turns_sha256 == hashlib.sha256("\nz\nuser\n\nuser\n\nassistant\né\n".encode()).hexdigest()
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (4, 1, hashlib.sha256("é".encode()).hexdigest())
    assert jobs.chat_digests(df.limit(0)).count() == 0
