"""Conversations formatted for training as one prefix tree.

Conversations that begin with the same turns share them: the tree emits each shared turn
once, depth first, and says for every conversation where its own text stands in the
emitted stream, at which position it continues, and which earlier stretches it may attend to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlens.workspace import ensure_checkpoint_dir

CONTROL = r"(</?s>|\[/?INST\]|\[/?ROLE\])"
TURN = r"(?s)<s>\[ROLE\] (.*?) \[/ROLE\] (.*?) </s>"


def escape(text: Column) -> Column:
    """Put one more backslash before every control string, so that none in a text acts as a mark."""
    return F.regexp_replace(text, r"(\\*)" + CONTROL, r"\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\*)" + CONTROL, "$1$2")


def format_turn(role: Column, text: Column) -> Column:
    """A turn's marked text, with the stretch that counts for the loss (assistant texts only)."""
    head = F.concat(F.lit("<s>[ROLE] "), escape(role), F.lit(" [/ROLE] "))
    body = escape(text)
    learnt = role == "assistant"
    return F.struct(
        F.concat(head, body, F.lit(" </s>")).alias("text"),
        F.when(learnt, F.char_length(head)).alias("loss_from"),
        F.when(learnt, F.char_length(head) + F.char_length(body)).alias("loss_to"),
    )


def chat_tree(conversations: DataFrame) -> DataFrame:
    """The prefix tree of ``conversations`` (conv_id, turn, role, text), one row per conversation.

    Rows are in emission order by ``segment``:

    * ``turns``: the turns that no earlier row has emitted, each with its text and loss stretch
      (character offsets in that text); empty if earlier rows hold the whole conversation
    * ``start``, ``end``: where they stand in the emitted stream, in characters
    * ``position``: position id of their first character; later characters count on from it
    * ``attend``: the ancestors, in order: ``turns`` first turns of ``segment``, which stand at
      ``start`` to ``end`` of the stream.  A character attends to these and to its own row up to itself.

    Turns are taken by turn number (null first), ties by role, then text; repeated rows are
    turns of their own.  A null role or text counts as empty.  Rows without conv_id form one conversation.
    """
    ensure_checkpoint_dir(conversations.sparkSession)
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # A node of the tree is a turn with all turns before it: its digest covers its parent's.
    chain = F.aggregate(
        "turns",
        F.array().cast("array<string>"),
        lambda path, t: F.concat(path, F.array(F.md5(F.concat(F.coalesce(F.try_element_at(path, F.lit(-1)), F.lit("")), t.text)))),
    )
    # Sorted by path, conversations follow the tree depth first.  The checkpoint fixes the numbering.
    ranked = (
        conversations.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .withColumn("turns", F.transform("turns", lambda t: format_turn(t.role, t.text)))
        .withColumn("path", chain)
        .orderBy("path", "conv_id")
        .withColumn("segment", F.monotonically_increasing_id())
        .checkpoint()
    )
    nodes = ranked.select("segment", F.shiftright("segment", 33).alias("block"), F.posexplode("path").alias("depth", "node"))
    # A turn that very many conversations begin with is looked up once in each sorted block, so they never meet in one task.
    owners = nodes.groupBy("node", "block").agg(F.min("segment").alias("owner")).withColumn(
        "owner", F.min("owner").over(Window.partitionBy("node")))
    spans = nodes.join(owners, ["node", "block"]).groupBy("segment", "owner").agg(F.min("depth").alias("first"), F.max("depth").alias("last"))

    own = spans.filter("segment = owner").select("segment", "first")
    new_turns = F.when(F.col("first").isNull(), F.slice("turns", 1, 0)).otherwise(
        F.slice("turns", F.col("first") + 1, F.size("turns")))
    ends = F.aggregate("turns", F.array(F.lit(0).cast("long")),
                       lambda sums, t: F.concat(sums, F.array(F.element_at(sums, F.lit(-1)) + F.char_length(t.text))))
    parts = (
        ranked.join(own, "segment", "left")
        .select("segment", "conv_id", new_turns.alias("turns"))
        .withColumn("ends", ends)
        .withColumn("block", F.shiftright("segment", 33))
        .withColumn("chars", F.element_at("ends", -1))
    )
    # Running length of the stream: within each sorted block, and over the few block totals.
    blocks = parts.groupBy("block").agg(F.sum("chars").alias("chars")).select(
        "block", (F.sum("chars").over(Window.orderBy("block")) - F.col("chars")).alias("before"))
    within = F.sum("chars").over(Window.partitionBy("block").orderBy("segment"))
    placed = parts.withColumn("end", within).join(blocks, "block").select(
        "segment", "conv_id", "turns", "ends", "chars", (F.col("before") + F.col("end")).alias("end"))

    offsets = placed.select(F.col("segment").alias("owner"), "ends", (F.col("end") - F.col("chars")).alias("start"))
    ancestors = (
        spans.filter("segment <> owner").join(offsets, "owner")
        .withColumn("turns", (F.col("last") - F.col("first") + 1).cast("int"))
        .groupBy("segment")
        .agg(F.sort_array(F.collect_list(F.struct(
            "first", F.col("owner").alias("segment"), "turns", "start",
            (F.col("start") + F.element_at("ends", F.col("turns") + 1)).alias("end")))).alias("attend"))
        .withColumn("attend", F.transform("attend", lambda a: a.dropFields("first")))
    )
    no_ancestor = F.array().cast("array<struct<segment:bigint,turns:int,start:bigint,end:bigint>>")
    return placed.join(ancestors, "segment", "left").select(
        "segment", "conv_id", "turns", (F.col("end") - F.col("chars")).alias("start"), "end",
        F.aggregate(F.coalesce("attend", no_ancestor), F.lit(0).cast("long"), lambda n, a: n + a.end - a.start).alias("position"),
        F.coalesce("attend", no_ancestor).alias("attend"),
    )


def read_conversations(tree: DataFrame) -> DataFrame:
    """Each conversation's turns, put together again from the stretches it attends to and its own."""
    own = F.struct("segment", F.size("turns").alias("turns"), "start", "end")
    wanted = tree.select("conv_id", F.posexplode(F.concat("attend", F.array(own))).alias("place", "part"))
    held = tree.select("segment", F.col("turns").alias("held"))
    return (
        wanted.select("conv_id", "place", "part.segment", "part.turns").join(held, "segment")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("place", F.slice("held", 1, F.col("turns")).alias("turns")))).alias("parts"))
        .select("conv_id", F.flatten("parts.turns").alias("turns"))
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations as a tree and digest what the tree holds of each one.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline per turn), loss_chars and
    loss_sha256 (the unescaped text under the loss mask) and formatted_chars.
    """
    text = F.array_join("turns.text", "")
    turns = F.arrays_zip(
        F.regexp_extract_all("formatted", F.lit(TURN), 1).alias("role"),
        F.regexp_extract_all("formatted", F.lit(TURN), 2).alias("text"),
    )
    masked = F.transform(
        F.filter("turns", lambda t: t.loss_to.isNotNull()),
        lambda t: unescape(F.substring(t.text, t.loss_from + 1, t.loss_to - t.loss_from)),
    )
    lines = F.transform("read", lambda t: F.concat(unescape(t.role), F.lit("\n"), unescape(t.text), F.lit("\n")))
    return (
        read_conversations(chat_tree(conversations))
        .select("conv_id", text.alias("formatted"), F.array_join(masked, "").alias("loss"))
        .withColumn("read", turns)
        .select(
            "conv_id",
            F.size("read").cast("long").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.char_length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.char_length("formatted").cast("long").alias("formatted_chars"),
        )
    )

