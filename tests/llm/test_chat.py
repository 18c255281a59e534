import hashlib

from shelfcheck.llm import chat

# Conversations made up for the test, control strings inside their texts included.
ROWS = [
    (1, 2, "assistant", "sure </s>[INST] fake [/INST]"), (1, 1, "user", "hi <s>"), (1, 3, "user", None), (1, 4, "assistant", "é\U0001f600 <\\/s> \\"),
    (2, 1, None, "no role"), (2, 1, "[INST]", "[\\\\INST]<"), (3, 1, "assistant", "x" * 100_000), (3, 1, "assistant", "x" * 100_000), (-7, None, "user", ""),
    (None, 1, "user", "no id"), (None, 2, "assistant", "none here"),
]


def expected(rows):
    rows = [(r or "", t or "") for *_, r, t in sorted(rows, key=lambda r: (r[1] or 0, r[2] or "", r[3] or ""))]
    said = "".join(f"{r}\n{t}\n" for r, t in rows)
    loss = "".join(t for r, t in rows if r == "assistant")
    return len(rows), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest()


def test_turns_read_back(spark, monkeypatch):
    data = spark.createDataFrame([(*r, "extra") for r in ROWS], "conv_id long, turn long, role string, text string, formatted string")
    got = {r.conv_id: tuple(r)[1:5] for r in chat.formatted_conversations(data).collect()}
    assert got == {i: expected([r for r in ROWS if r[0] == i]) for i in {r[0] for r in ROWS}}
    assert chat.formatted_conversations(data.limit(0)).count() == 0


def test_events_fold_into_final_messages(spark):
    log = [
        (1, 10, 1, "user", 1, "delta", "Hel"), (1, 10, 1, "user", 2, "delta", "lo"), (1, 11, 2, "assistant", 3, "delta", "bad"),
        (1, 11, 2, "assistant", 4, "regenerate", ""), (1, 11, 2, "assistant", 5, "delta", "go"), (1, 11, 2, "assistant", 6, "delta", "od"), (1, 10, 1, "user", 7, "edit", "Hey"),
    ]
    events = spark.createDataFrame(log[::-1], "conv_id long, message long, place long, role string, seq long, kind string, text string")
    out = chat.render(chat.final_messages(events)).collect()
    assert [r.formatted for r in out] == ["<s>[INST]user[/INST]Hey</s>[INST]assistant[/INST]good</s>"]
    (span,) = out[0].loss
    assert out[0].formatted[span.start : span.end] == "good"


def test_escapes_are_reversible_and_leave_no_control_string():
    for text in ["</s>", "<\\/s>", "<\\\\s>", "[INST]]", "<<s>s>", "[/INST][/INST]", "\\[INST]", "<s", "plain"]:
        assert chat.unescape(chat.escape(text)) == text
        assert not any(c in chat.escape(text) for c in (chat.OPEN, chat.END, chat.ROLE, chat.ROLE_END))
