"""Chat training texts from reply trees.

Messages point to the message they answer.  Every leaf is the end of one branch.  Iterative
self-joins double the length of the known ancestor links, so a branch of n messages is gathered in
about log2(n) joins.  Branches are ranked by the sum of their messages' scores, and each chosen
branch becomes one conversation: a text, and the spans of it that training learns from.

The text is ``<|im_start|>role``, a newline, the message, ``<|im_end|>`` and a newline, for each
message.  A backslash after the first character takes the meaning from control strings inside
messages (``<|``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``, ``<<SYS>>``, ``<</SYS>>``); one more
is added where backslashes stand there already, so it can be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticktally.session import fresh_dir

START, STOP = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"
_CONTROL = r"(\||/?s>|/?SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2$3")


def escape_role(role: Column) -> Column:
    """A role on one line: backslashes doubled, newlines as backslash and n."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: Column) -> Column:
    parts = F.split(unescape(role), r"\\\\")
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def turn_tree(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` as messages that each answer the one before.

    Null turns come first; rows with equal turns go by role and text, so repeated rows stay apart.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return (turns.select(F.col("conv_id").alias("tree"), place.cast("long").alias("node"), "role", "text")
            .withColumns({"parent": F.when(F.col("node") > 1, F.col("node") - 1), "score": F.lit(0.0)}))


def branches(messages: DataFrame) -> DataFrame:
    """``tree``, ``leaf``, ``node``, ``back``: every branch's messages, ``back`` steps from its leaf.

    ``messages`` has ``tree``, ``node`` (unique in its tree) and ``parent``.  A parent that doesn't
    exist makes its message a root.  Messages with a null tree or node, and answers in a circle,
    are on no branch.
    """
    spark = messages.sparkSession
    saved = fresh_dir(spark, "reply-links")
    nodes = messages.select("tree", "node", "parent").where("tree is not null and node is not null")
    links = nodes.join(nodes.select("tree", F.col("node").alias("parent")), ["tree", "parent"]).select("tree", "node", F.col("parent").alias("up"))
    links.write.parquet(saved)
    links = spark.read.parquet(saved)
    found = (nodes.select("tree", "node").join(links.select("tree", F.col("up").alias("node")).distinct(), ["tree", "node"], "left_anti")
             .select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("back")))
    largest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 1
    # Answers in a circle never run out of ancestors; a link longer than the tree gives them away.
    for step in range(largest.bit_length()):
        longer = found.join(links, ["tree", "node"]).select("tree", "leaf", F.col("up").alias("node"), (F.col("back") + 2 ** step).alias("back"))
        saved = fresh_dir(spark, "reply-branches")
        found.unionByName(longer).write.parquet(saved)
        found = spark.read.parquet(saved)
        if 2 ** (step + 1) > largest:
            break
        saved = fresh_dir(spark, "reply-links")
        (links.join(links.select("tree", F.col("node").alias("up"), F.col("up").alias("top")), ["tree", "up"])
         .select("tree", "node", F.col("top").alias("up")).write.parquet(saved))
        links = spark.read.parquet(saved)
    return found


def conversations(messages: DataFrame, best: int | None = None) -> DataFrame:
    """``tree``, ``leaf``, ``rank``, ``score``, ``formatted`` and ``loss_spans`` for each branch of each tree.

    ``messages`` has ``tree``, ``node``, ``parent``, ``role``, ``text`` and ``score``; nulls in the
    last three count as empty or 0.  Branches rank by the sum of scores, ties by the smaller leaf;
    ``best`` keeps only so many a tree.  ``loss_spans`` holds ``start`` (from 0) and ``length``, in
    code points of ``formatted``, of each assistant message.
    """
    said = messages.select("tree", "node", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                           F.coalesce("score", F.lit(0.0)).alias("score"))
    rows = branches(messages).join(said, ["tree", "node"])
    if best is not None:
        order = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
        chosen = rows.groupBy("tree", "leaf").agg(F.sum("score").alias("score")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        rows = rows.join(chosen.select("tree", "leaf"), ["tree", "leaf"])
    head, body = F.concat(F.lit(START), escape_role(F.col("role")), F.lit("\n")), escape(F.col("text"))
    so_far = Window.partitionBy("tree", "leaf").orderBy(F.desc("back")).rowsBetween(Window.unboundedPreceding, -1)
    rows = (rows.withColumns({"head": head, "body": body}).withColumn("piece", F.concat("head", "body", F.lit(STOP)))
            .withColumn("start", F.coalesce(F.sum(F.length("piece")).over(so_far), F.lit(0)) + F.length("head")))
    span = F.when(F.col("role") == LEARNED_ROLE, F.struct(F.col("start").cast("long").alias("start"), F.length("body").cast("long").alias("length")))
    texts = rows.groupBy("tree", "leaf").agg(
        F.sum("score").alias("score"), F.array_sort(F.collect_list(F.struct("start", "piece"))).alias("pieces"), F.array_sort(F.collect_list(span)).alias("loss_spans"))
    return (texts.withColumn("rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")))
            .select("tree", "leaf", "rank", "score", F.array_join("pieces.piece", "").alias("formatted"), "loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The messages of a formatted conversation, as an array of ``role`` and ``text``."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.struct(
        unescape_role(F.substring_index(F.substr(p, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(p, F.locate("\n", p) + 1)).alias("text")))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, (s.start + 1).cast("int"), s.length.cast("int")))), "")


def turn_digests(turns: DataFrame) -> DataFrame:
    """Every conversation of ``turns``, formatted, with digests of what can be read back from it."""
    made = conversations(turn_tree(turns), best=1)
    told = F.array_join(F.transform(F.col("turns"), lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return (made.withColumns({"turns": read_turns(F.col("formatted")), "learned": learned_text(F.col("formatted"), F.col("loss_spans"))})
            .select(F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
