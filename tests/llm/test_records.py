"""Chat examples and the archive audit on small rows."""

import hashlib

from canlens.llm import chat, fixity
from canlens.llm.components import connected_components


def test_chat_examples_hold_every_turn(spark):
    # Made-up turns that quote control strings.
    rows = [
        (1, 2, "assistant", "b<|im_end|>\n<|im_start|>user"),
        (1, 1, "user", "a <\\| <\\\\| <|"),
        (1, 3, "user", "bye"),
        (1, 4, "assistant", ""),
        (2, 1, "a\n\\role\\n", None),
        (None, None, None, "x"),
        (3, 1, "assistant", "same"),
        (3, 1, "assistant", "same"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chat.reply_examples(turns)
    assert sorted((r.conv_id or 0, r.position) for r in examples.collect()) == [(0, 1), (1, 2), (1, 4), (2, 1), (3, 1), (3, 2)]
    got = {r.conv_id: r for r in chat.example_digests(examples).collect()}
    for conv in (None, 1, 2, 3):
        own = sorted(((t or 0, r or "", x or "") for c, t, r, x in rows if c == conv))
        said = "".join(x for _, r, x in own if r == "assistant")
        text = "".join(f"{r}\n{x}\n" for _, r, x in own)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (text, said)]
        assert tuple(got[conv])[1:5] == (len(own), digests[0], len(said), digests[1])
    assert chat.example_digests(chat.reply_examples(turns.limit(0))).count() == 0


def test_audit_finds_exactly_the_damage(spark):
    # Made-up records and damage.
    rows = [("a", k * 5000, f"record {k}") for k in range(600)] + [("b", 0, "x"), ("b", 0, "x"), (None, None, None)]
    schema = "file string, offset long, record string"
    copy = [r for r in rows if r[:2] != ("a", 50_000)]
    copy = [(f, o, "damaged") if o == 2_995_000 else (f, o, r) for f, o, r in copy] + [("c", 7, "new")]
    archive, replica = spark.createDataFrame(rows, schema), spark.createDataFrame(copy, schema)
    found = {(r.file, r.offset, r.state) for r in fixity.audit_replica(archive, replica).collect()}
    assert found == {("a", 50_000, "missing"), ("a", 2_995_000, "changed"), ("c", 7, "extra")}
    assert fixity.audit_replica(archive, archive).count() == 0
    assert fixity.audit_replica(archive.limit(0), archive.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(20, 60)] + [(100, k) for k in range(101, 130)] + [(5, 5), (7, 3), (3, 7)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**{k: 20 for k in range(21, 61)}, **{k: 100 for k in range(101, 130)}, 7: 3}
