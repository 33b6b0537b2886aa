"""Chat formatting: reply trees become one training conversation per chosen branch.

Each message names the one it answers.  Self-joins double the distance over
which a message knows its ancestor and the summed score on the way, so a branch of
n messages takes log2(n) rounds.  The same jumps lead each leaf to its root, which
gives the branch's score with one row per leaf.  Only the branches that are chosen
by it are listed message by message, and their texts join them.

A turn reads ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a
line break.  Inside a text a backslash is doubled and ``<|`` becomes ``<\\|``, so
no text can hold a control string and the change can be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.session import materialize

START, STOP = "<|im_start|>", "<|im_end|>"
#: Stands for a line break inside a role.
BREAK = "<|break|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def reply_jumps(messages: DataFrame) -> list[DataFrame]:
    """For each k the links ``(node, to, score)`` over 2**k answers; ``score`` leaves out that of ``to``."""
    n = messages.count()
    links, jumps = messages.where("parent IS NOT NULL").select("node", F.col("parent").alias("to"), "score"), []
    while not links.isEmpty():
        if 2 ** len(jumps) >= n:
            raise ValueError("messages answer each other in a circle")
        jumps.append(links)
        onward = links.select(F.col("node").alias("to"), F.col("to").alias("further"), F.col("score").alias("more"))
        links = materialize(links.join(onward, "to").select("node", F.col("further").alias("to"), (F.col("score") + F.col("more")).alias("score")), "jumps")
    return jumps


def branch_scores(messages: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """``(tree, leaf, total)``: the summed score from each leaf up to its root."""
    answered = messages.select(F.col("parent").alias("node"))
    branches = messages.join(answered, "node", "left_anti").select("tree", F.col("node").alias("leaf"), F.col("node").alias("at"), (F.col("score") * 0).alias("total"))
    for links in reversed(jumps):
        up = branches.join(links.withColumnRenamed("node", "at"), "at", "left")
        branches = up.select("tree", "leaf", F.coalesce("to", "at").alias("at"), F.when(F.col("to").isNull(), F.col("total")).otherwise(F.col("total") + F.col("score")).alias("total"))
    roots = messages.select(F.col("node").alias("at"), "score")
    return branches.join(roots, "at").select("tree", "leaf", (F.col("total") + F.col("score")).alias("total"))


def branch_paths(leaves: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """``(leaf, node, up)``: every message of the branches of ``leaves`` and its distance from the leaf."""
    paths = leaves.select("leaf", F.col("leaf").alias("node"), F.lit(0).alias("up"))
    for k, links in reversed([*enumerate(jumps)]):
        paths = materialize(paths.union(paths.join(links, "node").select("leaf", "to", F.col("up") + 2**k)), "paths")
    return paths


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``tree, leaf, n_turns, formatted, loss_spans`` for the best branches of each tree.

    ``messages`` has ``tree, node, parent, role, text, score``; ``node`` is a
    unique number and ``parent`` a node of the same tree, null for a root.  Null
    roles and texts count as empty, null scores as 0; of equal branches the one
    with the smaller leaf comes first.  Answers in a circle are an error.  ``loss_spans`` are the places (code
    points, end exclusive) of the assistant's texts.  A conversation is one
    value, so its turns meet in one task, and only those.
    """
    number = "long" if isinstance(messages.schema["score"].dataType, T.IntegralType) else "double"
    score = F.coalesce("score", F.lit(0)).cast(number).alias("score")
    messages = materialize(messages.select("tree", "node", "parent", "role", "text", score), "messages")
    links = messages.select("tree", "node", "parent", "score")
    jumps = reply_jumps(links)
    place = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("total"), "leaf"))
    best = materialize(branch_scores(links, jumps).withColumn("place", place).where(F.col("place") <= branches), "best_branches")
    turns = branch_paths(best, jumps).join(messages.select("node", "tree", "role", "text"), "node")

    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(BREAK))
    turns = turns.select("tree", "leaf", "up", F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("learn"), F.concat(F.lit(START), role, F.lit("\n")).alias("head"), escape(F.coalesce("text", F.lit(""))).alias("body"))
    turn = F.concat("head", "body", F.lit(f"{STOP}\n"))
    order = Window.partitionBy("leaf").orderBy(F.desc("up"))
    stop = F.sum(F.length(turn)).over(order) - len(STOP) - 1
    turns = turns.withColumn("turn", turn).withColumn("stop", stop).withColumn("start", F.col("stop") - F.length("body"))
    parts = F.array_sort(F.collect_list(F.struct("stop", "start", "learn", "turn")))
    whole = turns.groupBy("leaf").agg(F.first("tree").alias("tree"), F.count("*").alias("n_turns"), parts.alias("parts"))
    spans = F.transform(F.filter("parts", lambda p: p["learn"]), lambda p: F.struct(p["start"].alias("start"), p["stop"].alias("stop")))
    return whole.select("tree", "leaf", "n_turns", F.array_join(F.transform("parts", lambda p: p["turn"]), "").alias("formatted"), spans.alias("loss_spans"))


def chained_turns(conversations: DataFrame) -> DataFrame:
    """Plain conversations ``(conv_id, turn, role, text)`` as trees with a single branch."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "node")
    rows = conversations.select(F.monotonically_increasing_id().alias("node"), "conv_id", "turn", "role", "text")
    return rows.select(F.col("conv_id").alias("tree"), "node", F.lag("node").over(order).alias("parent"), "role", "text", F.length("text").alias("score"))


def read_back(formatted: DataFrame) -> DataFrame:
    """What a reader of the formatted conversations gets: digests of the turns and of the learned texts."""
    segments = F.slice(F.split("formatted", r"<\|im_start\|>", -1), 2, F.greatest(F.col("n_turns"), F.lit(1)).cast("int"))
    head = lambda s: F.substring_index(s, "\n", 1)
    role = lambda s: unescape(F.replace(head(s), F.lit(BREAK), F.lit("\n")))
    body = lambda s: unescape(F.substring(s, F.length(head(s)) + 2, F.length(s) - F.length(head(s)) - len(STOP) - 2))
    turns = F.array_join(F.transform(segments, lambda s: F.concat(role(s), F.lit("\n"), body(s), F.lit("\n"))), "")
    learned = F.array_join(F.transform("loss_spans", lambda p: unescape(F.substring(F.col("formatted"), p["start"].cast("int") + 1, (p["stop"] - p["start"]).cast("int")))), "")
    return formatted.select(
        F.col("tree").alias("conv_id"),
        F.size(segments).cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
