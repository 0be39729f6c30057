"""Chat messages that answer one another, formatted as conversations with a mask of the text to learn.

A message may have several answers, so messages form trees.  Self-joins of the messages' keys find
each one's ancestor 1, 2, 4, 8, ... steps up; these jumps give every branch's score in a few joins
however long it is, and then list the messages of the chosen branches alone.

Each turn stands between the marks of its role.  A mark inside a text gets a backslash before its
last character, one more than it may have there already, so the text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linecraft.session import stored

MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
#: Every other role is written out before its text.
ROLE, SAYS, DONE = "[ROLE]", "[/ROLE]", "[/TURN]"
#: A mark, or one with backslashes in it: all but its last character, the backslashes, the last character.
MARK = r"(<</?SYS>|</?s|\[/?INST|\[/?ROLE|\[/TURN)(\\*)([>\]])"
TURN = re.compile(r"<<SYS>>(?P<system>.*?)<</SYS>>|\[INST\](?P<user>.*?)\[/INST\]|<s>(?P<assistant>.*?)</s>|\[ROLE\](?P<role>.*?)\[/ROLE\](?P<other>.*?)\[/TURN\]", re.S)
ESCAPED = re.compile(MARK.replace(r"(\\*)", r"\\(\\*)"))


def reply_chain(turns: DataFrame) -> DataFrame:
    """Conversations stored by ``turn`` as messages, each answering the one before (of equal turns, by role, then text)."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = turns.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("message_id"))
    return number.withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1)).withColumn("score", F.lit(0.0))


def jumps(keys: DataFrame) -> list[DataFrame]:
    """For 1, 2, 4, ... steps: the messages with so many ancestors, the farthest of them (``up``), and the scores from the message to before it.

    Joining a list of jumps with itself doubles its steps; fewer messages are left each time.
    """
    known = keys.select("conv_id", F.col("message_id").alias("up"))
    found = [stored(keys.withColumnRenamed("parent_id", "up").join(known, ["conv_id", "up"]), "jumps")]
    size, most = found[0].count(), keys.count()
    while size:
        if 2 ** len(found) > 2 * most:
            raise ValueError("some messages answer each other in a circle")
        further = found[-1].select("conv_id", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"))
        found.append(stored(found[-1].join(further, ["conv_id", "up"]).select("conv_id", "message_id", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score")), "jumps"))
        size = found[-1].count()
    return found[:-1]


def best_branches(keys: DataFrame, steps: list[DataFrame], branches: int) -> DataFrame:
    """``conv_id``, ``branch`` (from 1) and ``message_id`` of the last message of the highest-scored branches.

    A branch runs from a first message to one without answers; its score is the sum of its messages' scores.
    """
    answered = keys.select("conv_id", F.col("parent_id").alias("message_id")).where("message_id is not null").distinct()
    walk = keys.join(answered, ["conv_id", "message_id"], "left_anti").select("conv_id", "message_id", F.col("message_id").alias("at"), F.lit(0.0).alias("total"))
    for jump in reversed(steps):
        jump = jump.select("conv_id", F.col("message_id").alias("at"), "up", "score")
        walk = (walk.join(jump, ["conv_id", "at"], "left")
                .select("conv_id", "message_id", F.coalesce("up", "at").alias("at"), (F.col("total") + F.coalesce("score", F.lit(0.0))).alias("total")))
    first = keys.select("conv_id", F.col("message_id").alias("at"), "score")
    order = Window.partitionBy("conv_id").orderBy(F.desc("total"), "message_id")
    scored = walk.join(first, ["conv_id", "at"]).withColumn("total", F.col("total") + F.col("score"))
    return scored.withColumn("branch", F.row_number().over(order)).where(F.col("branch") <= branches).select("conv_id", "branch", "message_id")


def branch_messages(messages: DataFrame, branches: int) -> DataFrame:
    """``conv_id``, ``branch``, ``message_id`` and ``above``: every message of the chosen branches and how far it stands above the last one."""
    keys = stored(messages.groupBy("conv_id", "message_id").agg(F.min("parent_id").alias("parent_id"), F.max(F.coalesce("score", F.lit(0.0))).alias("score")), "messages")
    steps = jumps(keys)
    path = best_branches(keys, steps, branches).withColumn("above", F.lit(0).cast("long"))
    for i, jump in reversed(list(enumerate(steps))):
        path = stored(path, "branches")
        higher = path.join(jump.select("conv_id", "message_id", "up"), ["conv_id", "message_id"])
        path = path.unionByName(higher.select("conv_id", "branch", F.col("up").alias("message_id"), (F.col("above") + 2 ** i).alias("above")))
    return path


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, MARK, r"$1$2\\$3")


def unescaped(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``conv_id``, ``branch``, ``text`` and ``loss``: the highest-scored branches of every conversation, one text each.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id`` (null, or not in the conversation: a first message),
    ``role``, ``text`` and ``score``.  ``loss`` lists the places (``start``, ``end``, in characters) of what assistants say, for training
    on these alone.  A null text or role is empty, a null score is 0.  A message stored twice is written twice.  Messages that answer each other in a circle
    raise an error.
    """
    known = F.col("role").isin(*MARKS)
    mark = lambda side: F.coalesce(*[F.when(F.col("role") == role, marks[side]) for role, marks in MARKS.items()])
    role = F.concat(F.lit(ROLE), escaped(F.coalesce("role", F.lit(""))), F.lit(SAYS))
    turns = messages.select("conv_id", "message_id", F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("learn"), F.when(known, mark(0)).otherwise(role).alias("opens"),
                            escaped(F.coalesce("text", F.lit(""))).alias("says"), F.when(known, mark(1)).otherwise(DONE).alias("closes"))
    placed = turns.join(branch_messages(messages, branches), ["conv_id", "message_id"])
    order = Window.partitionBy("conv_id", "branch").orderBy(F.desc("above"), "opens", "says")
    whole = F.concat("opens", "says", "closes")
    end = F.sum(F.length(whole)).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("closes")
    turn = F.struct(F.row_number().over(order).alias("place"), whole.alias("text"), "learn", (end - F.length("says")).alias("start"), end.alias("end"))
    together = placed.select("conv_id", "branch", turn.alias("turn")).groupBy("conv_id", "branch").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    loss = F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end")))
    return together.select("conv_id", "branch", F.array_join("turns.text", "").alias("text"), loss.alias("loss"))


def read_turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    found = []
    for turn in TURN.finditer(text):
        kind = turn.lastgroup
        found.append((unescaped(turn["role"]) if kind == "other" else kind, unescaped(turn[kind])))
    return found


def read_back(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read from their texts and masks: numbers and SHA-256 digests of the turns and of the text to learn."""

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, text, loss in zip(batch["conv_id"], batch["text"], batch["loss"]):
                turns = read_turns(text)
                learn = "".join([unescaped(text[span["start"]:span["end"]]) for span in loss])
                said = "".join([f"{role}\n{words}\n" for role, words in turns])
                rows.append((conv_id, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learn), hashlib.sha256(learn.encode()).hexdigest(), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", "text", "loss").mapInPandas(
        digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
