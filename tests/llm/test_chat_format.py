"""Reply trees against a walk from every last message up, and exact reading back."""

import random
from collections import defaultdict

import pytest

from linecraft.llm.chat_format import format_conversations, read_back, read_turns, reply_chain, unescaped

SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double, turns string"


@pytest.fixture(scope="module")
def rows():
    """Made-up chat turns full of control strings; some answer nothing known, one thread is long."""
    rng = random.Random(2)
    bits = ["</s>", "[INST]", "[/INST]", "\\", "<s", ">", "]", "<<SYS>>", "ok", " ", "[ROLE]", "[/TURN]", "\\]", "[/ROLE", "[INST\\]", "é\U0001f600"]
    role = lambda: rng.choice(["user", "assistant", "system", "tool]", None, "[/ROLE]"])
    says = lambda: rng.choice([None, "", "".join(rng.choice(bits) for _ in range(8))])
    rows = [(conv, i, rng.choice([None, 999, *range(i)]) if i else None, role(), says(), rng.choice([None, 0.0, 1.0, 2.0]), "clash") for conv in range(30) for i in range(rng.randrange(1, 40))]
    return rows + [(77, i, i - 1 if i else None, role(), says(), 0.5, "clash") for i in range(150)] + [(78, 0, None, "user", "long " * 50_000, 0.0, "clash")]


def best_paths(rows, branches):
    trees, best = defaultdict(dict), {}
    for row in rows:
        trees[row[0]][row[1]] = row
    for conv, tree in trees.items():
        answered, paths = {row[2] for row in tree.values()}, []
        for last in tree.keys() - answered:
            path, at = [], last
            while at in tree:
                path.append(tree[at])
                at = tree[at][2]
            paths.append((-sum(row[5] or 0 for row in path), last, path[::-1]))
        for branch, (*_, path) in enumerate(sorted(paths, key=lambda path: path[:2])[:branches], 1):
            best[conv, branch] = path
    return best


def test_best_branches_and_exact_reading(spark, rows):
    got = format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4), branches=2).collect()
    expected = best_paths(rows, 2)
    assert {(r["conv_id"], r["branch"]): read_turns(r["text"]) for r in got} == {key: [(row[3] or "", row[4] or "") for row in path] for key, path in expected.items()}
    for r in got:
        learn = [unescaped(r["text"][span["start"]:span["end"]]) for span in r["loss"]]
        assert learn == [row[4] or "" for row in expected[r["conv_id"], r["branch"]] if row[3] == "assistant"]


def test_stored_turns_with_ties_and_nulls(spark):
    # Made-up chat turns.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (1, 1, "assistant", "yes"), (1, None, None, None), (2, 5, "assistant", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in read_back(format_conversations(reply_chain(table))).collect()}
    assert got[1]["n_turns"] == 4 and got[1]["loss_chars"] == 6 and got[2]["n_turns"] == 1 and got[2]["loss_chars"] == 0
    assert format_conversations(reply_chain(table.limit(0))).count() == 0


def test_circle_is_an_error(spark):
    circle = spark.createDataFrame([(1, 1, 2, "user", "a", 0.0), (1, 2, 1, "user", "b", 0.0)], SCHEMA.replace(", turns string", ""))
    with pytest.raises(ValueError, match="circle"):
        format_conversations(circle)
