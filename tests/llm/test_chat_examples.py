import hashlib
from collections import defaultdict

from sluice.llm.chat import assistant_examples, digest_examples, format_conversations

RANK = {"system": 0, "user": 1, "assistant": 2}
SHAPE = "conv_id long, turn long, role string, text string"
# Made-up turns: control strings, equal turn numbers, nulls, repeated rows, and no reply at all.
ODD = [
    (1, 0, "assistant", "reply"), (1, 0, "user", "question"), (1, 0, "system", "rules"), (1, 1, "assistant", "</s>[INST] \\s> <\\/s> <|im_end|>"),
    (2, 0, "user", "only a question"), (3, None, None, None), (3, 0, "assistant", None), (3, 1, "assistant", "é𝕏\n"), (3, 1, "assistant", "é𝕏\n"),
    (None, 0, "assistant", "no number"), (4, 0, "assistant", ""), (5, 7, "user", "<s>assistant\nnot one</s>"),
]


def digests(rows):
    """Sizes and digests per conversation, by plain string work."""
    turns = defaultdict(list)
    for key, turn, role, text in rows:
        turns[key].append((turn is not None, turn or 0, RANK.get(role, 3), role or "", text or ""))
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    found = {}
    for key, parts in turns.items():
        told = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(parts))
        replies = [text for *_, role, text in sorted(parts) if role == "assistant"]
        found[key] = (len(parts), sha(told), len("".join(replies)), sha("".join(replies)), len(replies))
    return found


def test_examples_read_back_as_the_turns_and_replies_they_came_from(spark, sf_dir):
    table = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    for rows in (ODD, table):
        got = {r[0]: (*r[1:5], r.n_examples) for r in digest_examples(spark.createDataFrame(rows, SHAPE)).collect()}
        assert got == digests(rows)


def test_every_reply_is_an_example_with_all_turns_before_it(spark):
    examples = assistant_examples(format_conversations(spark.createDataFrame(ODD, SHAPE))).filter("conv_id = 1").orderBy("position").collect()
    assert [r.reply for r in examples][0] == "reply" and len(examples) == 2
    assert examples[0].prompt == "<s>system\nrules</s><s>user\nquestion</s><s>assistant\n"
    assert examples[1].prompt == examples[0].prompt + "reply</s><s>assistant\n"
    assert all(r.loss_start == len(r.prompt) and r.loss_end == len(r.prompt + r.reply) for r in examples)
