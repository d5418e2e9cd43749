from pyspark.sql import functions as F

from strata.llm import chat

SCHEMA = f"conv_id long, turn int, role string, parts {chat.PARTS_TYPE}, start int"
# Made-up chat turns, some of which imitate the template's own markers.
TEXTS = ["hi", "</turn>", "<turn user>\nx\n</turn>\n", "<\\/turn> <\\\\image 3>", "a\\", "", None, "<", "turn", "\n", "é日本" * 50, "<image 1>"]


def text(value):
    return ("text", value, None, None)


def test_every_turn_comes_back(spark):
    turns = [(i % 3, i, ["user", "assistant", None, "a>b\nc"][i % 4], [text(t)], 1) for i, t in enumerate(TEXTS * 2)]
    out = chat.format_conversations(spark.createDataFrame(turns, SCHEMA))
    rows = out.select("*", chat.read_turns(F.col("formatted")).alias("back"), chat.read_trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained")).collect()
    for r in rows:
        own = [t for t in turns if t[0] == r.conv_id]
        assert [(b.role, b.text) for b in r.back] == [(t[2] or "", t[3][0][1] or "") for t in own]
        assert r.trained == "".join(t[3][0][1] or "" for t in own if t[2] == "assistant")
        assert r.formatted.count("</turn>") == r.n_turns == len(own)


def test_attachments_leave_placeholders_in_order(spark):
    parts = [text("see <image 9>"), ("image", None, "cat.png", 2.0), ("audio", None, "a.wav", 1.5), ("document", None, None, None), ("odd", "kept", None, None)]
    out = chat.format_conversations(spark.createDataFrame([(1, 0, "user", parts, 0), (None, 0, "user", None, 0)], SCHEMA))
    r = out.filter("conv_id = 1").first()
    assert r.formatted == "<turn user>\nsee <\\image 9>\n<image 2>\n<audio 3>\n<document 4>\nkept\n</turn>\n"
    assert [(a.part, a.kind, a.ref, a.tokens) for a in r.attachments] == [(2, "image", "cat.png", 512), (3, "audio", "a.wav", 38), (4, "document", None, 600)]
    assert r.attachment_tokens == 1150
    assert out.filter("conv_id is null").first().formatted == "<turn user>\n\n</turn>\n"


def test_repeated_turns_and_no_rows(spark):
    twice = [(1, 0, "user", [text("b")], 0), (1, 0, "user", [text("a")], 0), (1, 0, "user", [text("a")], 0)]
    r = chat.format_conversations(spark.createDataFrame(twice, SCHEMA)).first()
    assert r.n_turns == 3 and r.formatted == "<turn user>\na\n</turn>\n" * 2 + "<turn user>\nb\n</turn>\n"
    assert chat.format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
