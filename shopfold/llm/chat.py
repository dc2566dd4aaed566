"""Chat formatting of reply trees, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfold.llm.common import staged

BEGIN, END = "<|im_start|>", "<|im_end|>\n"
#: What may follow ``<`` or ``[`` in the control strings of common chat templates.
_CONTROL = r"(?=\|[^|<>]*\|>|/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    """Break control strings by a backslash after their first character; ``unescape`` takes it out."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def reply_chain(turns: DataFrame, tree_col: str, order_col: str, role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Plain conversations as trees: every row replies to the one before it.

    Rows come in the order of ``order_col``, null first, then of role and text.
    """
    order = Window.partitionBy(tree_col).orderBy(order_col, role_col, text_col)
    node = F.row_number().over(order).cast("long")
    rows = turns.select(F.col(tree_col).alias("tree"), node.alias("node"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    return rows.withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1)).withColumn("score", F.lit(0.0))


def branches(messages: DataFrame, best: int | None = None) -> DataFrame:
    """(tree, leaf, rank, node, distance): the messages of each tree's root-to-leaf paths.

    Self-joins double the reach of every message's link to its ancestors (1, 2, 4,
    ... steps up) until no link is left. From the leaves, joins with these tables in
    falling order then reach each ancestor once, so a path of n messages takes about
    2 log n joins. Paths are ranked by the sum of their scores, ties by the smaller
    leaf; ``best`` keeps that many of each tree. Raises ValueError if replies form a circle.
    """
    nodes = messages.select("tree", "node", "parent", "score")
    up = nodes.select("tree", "node", F.col("parent").alias("up")).where("up is not null")
    up = staged(up.join(nodes.select("tree", F.col("node").alias("up")), ["tree", "up"], "left_semi").select("tree", "node", "up"), "replies")
    links, reach = [], up.count()
    most = reach.bit_length() + 1
    while reach:
        if len(links) > most:
            raise ValueError("replies form a circle")
        links.append(up)
        further = up.select("tree", F.col("node").alias("up"), F.col("up").alias("next"))
        up = staged(up.join(further, ["tree", "up"]).select("tree", "node", F.col("next").alias("up")), "ancestors")
        reach = up.count()
    parents = links[0].select("tree", F.col("up").alias("node")) if links else nodes.select("tree", "node").limit(0)
    paths = nodes.join(parents, ["tree", "node"], "left_anti").select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("distance"))
    for k in reversed(range(len(links))):
        here = F.struct("node", "distance")
        there = F.when(F.col("up").isNotNull(), F.struct(F.col("up").alias("node"), (F.col("distance") + 2**k).alias("distance")))
        reached = paths.join(links[k], ["tree", "node"], "left").select("tree", "leaf", F.explode(F.array_compact(F.array(here, there))).alias("x"))
        paths = reached.select("tree", "leaf", "x.*")
    paths = staged(paths, "branches")
    scored = paths.join(nodes, ["tree", "node"]).groupBy("tree", "leaf").agg(F.sum(F.coalesce("score", F.lit(0.0))).alias("score"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
    ranked = scored.select("tree", "leaf", rank.alias("rank"))
    return paths.join(ranked if best is None else ranked.where(F.col("rank") <= best), ["tree", "leaf"])


def format_trees(messages: DataFrame, best: int | None = None, learn: str = "assistant") -> DataFrame:
    """Format each root-to-leaf path of reply trees as one conversation.

    ``messages`` has tree, node (unique within its tree), parent (null or unknown:
    a root), role, text and score. Returns tree, rank (1 is the branch with the
    highest total score), formatted, and segments: the same text in pieces, each
    with the loss mask, which covers exactly the texts of the role ``learn``.

    Control strings in texts and roles are escaped, so ``read_turns`` gives the
    conversation back. Null roles, texts and scores count as empty or zero; rows of
    a null tree form a tree of their own; other columns are ignored; an empty table gives an empty result.
    """
    keyed = messages.select(
        F.struct(F.col("tree").isNull().alias("none"), F.coalesce("tree", F.lit(0).cast(messages.schema["tree"].dataType)).alias("id")).alias("tree"),
        "node", "parent", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), "score",
    )
    keyed = staged(keyed, "messages")
    paths = branches(keyed, best).join(keyed.select("tree", "node", "role", "text"), ["tree", "node"])
    turns = paths.groupBy("tree", "leaf", "rank").agg(F.collect_list(F.struct((-F.col("distance")).alias("place"), "role", "text")).alias("turns"))

    def segments(turn: Column) -> Column:
        fixed, none = (lambda text: F.struct(text.alias("text"), F.lit(False).alias("loss"))), F.lit("\n")
        said = F.struct(escape(turn["text"]).alias("text"), (turn["role"] == learn).alias("loss"))
        return F.array(fixed(F.concat(F.lit(BEGIN), _escape_role(turn["role"]), none)), said, fixed(F.lit(END)))

    formatted = turns.withColumn("segments", F.flatten(F.transform(F.sort_array("turns"), segments)))
    tree = F.when(~F.col("tree.none"), F.col("tree.id"))
    return formatted.select(tree.alias("tree"), "rank", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - F.lit(1 + len(END)))
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    parts = F.split(formatted, BEGIN.replace("|", r"\|"))
    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda x: x["loss"]), lambda x: unescape(x["text"])), "")
