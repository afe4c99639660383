"""Chats in any of several layouts, as marked-up training text.

Chat data keeps its turns in many ways: one row per turn, a list of messages, a
prompt with its answer, an instruction with its output.  A record's layout is
told by a fingerprint, the hash of the nested fields it fills.  The fingerprint
selects a declared mapping, which gives the same kind of turns for all.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"


@dataclass(frozen=True)
class Layout:
    """Nested fields that a record fills, some of which it may leave out, and SQL that makes turns of them.

    ``turns`` gives an array of (role, text).  If the layout is ``by_turn``, each
    record is one turn of the conversation that its id names.
    """

    name: str
    fields: tuple[str, ...]
    turns: str
    optional: tuple[str, ...] = ()
    by_turn: bool = False

    def signatures(self) -> list[str]:
        some = chain.from_iterable(combinations(self.optional, n) for n in range(len(self.optional) + 1))
        return [signature([*self.fields, *extra]) for extra in some]

    def columns(self) -> set[str]:
        return {top_level(path) for path in (*self.fields, *self.optional)}


def _alternating(question: str, answer: str) -> str:
    return (f"filter(array(struct('system' AS role, system AS text), struct('user' AS role, {question} AS text), "
            f"struct('assistant' AS role, {answer} AS text)), t -> t.text IS NOT NULL)")


LAYOUTS = (
    Layout("turns", (), "array(struct(role, text))", optional=("role", "text"), by_turn=True),
    Layout("messages", ("messages[].content", "messages[].role"),
           "transform(messages, m -> struct(m.role AS role, m.content AS text))"),
    Layout("shared conversations", ("conversations[].from", "conversations[].value"),
           "transform(conversations, m -> struct(CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' "
           "ELSE m.from END AS role, m.value AS text))"),
    Layout("instruction", ("instruction", "output"), _alternating("concat_ws('\\n\\n', instruction, input)", "output"),
           optional=("input", "system")),
    Layout("response", ("prompt", "response"), _alternating("prompt", "response"), optional=("system",)),
    Layout("completion", ("prompt", "completion"), _alternating("prompt", "completion"), optional=("system",)),
)


def signature(paths: Sequence[str]) -> str:
    return ",".join(sorted(paths))


def top_level(path: str) -> str:
    return path.split(".")[0].removesuffix("[]")


def nested_fields(schema: T.DataType, path: str = "") -> list[str]:
    """Paths of all fields without fields of their own, such as 'messages[].role'."""
    if isinstance(schema, T.ArrayType):
        return nested_fields(schema.elementType, path + "[]")
    if isinstance(schema, T.StructType):
        return [p for f in schema for p in nested_fields(f.dataType, f"{path}.{f.name}" if path else f.name)]
    return [path]


def canonical_turns(records: DataFrame, id_column: str = "conv_id", layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """The turns of all records: ``conv_id``, ``record``, ``layout``, ``turn``, ``role`` and ``text``.

    ``record`` tells whole conversations apart that share an id; it is null where
    each record is one turn.  Those are numbered by the column ``turn``.  A record
    whose fields fit no layout, or that has no turns, gives one row without role and
    text.  Fields that no layout declares are ignored.
    """
    known = {path for layout in layouts for path in (*layout.fields, *layout.optional)}
    paths = sorted(known & set(nested_fields(records.schema)))
    present = {top_level(path) for path in paths}
    fitting = [x for x in layouts if set(x.fields) <= set(paths) and (x.fields or x.columns() <= present)]
    fingerprint = F.xxhash64(F.concat_ws(",", *[F.when(F.col(top_level(p)).isNotNull(), F.lit(p)) for p in paths]))
    absent = {name for x in fitting for name in x.columns() | {"system", "input"}} - set(records.columns)
    added = {"fingerprint": fingerprint, "record": F.monotonically_increasing_id()}
    rows = records.withColumns({name: F.lit(None).cast("string") for name in absent}).withColumns(added)
    layout, turns, by_turn = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role:string,text:string>>"), F.lit(False)
    for x in fitting:
        chosen = F.col("fingerprint").isin(*[F.xxhash64(F.lit(text)) for text in x.signatures()])
        layout = F.when(chosen, F.lit(x.name)).otherwise(layout)
        turns = F.when(chosen, F.expr(x.turns)).otherwise(turns)
        by_turn = F.when(chosen, F.lit(x.by_turn)).otherwise(by_turn)
    number = F.col("turn").cast("long") if "turn" in records.columns else F.lit(None).cast("long")
    found = rows.select(F.col(id_column).alias("conv_id"), layout.alias("layout"), by_turn.alias("by_turn"),
                        number.alias("number"), "record", F.posexplode_outer(turns).alias("place", "turn"))
    return found.select("conv_id", F.when(~F.col("by_turn"), F.col("record")).alias("record"), "layout",
                        F.when(F.col("by_turn"), F.col("number")).otherwise(F.col("place")).alias("turn"),
                        F.when(F.col("turn").isNotNull(), F.coalesce("turn.role", F.lit(""))).alias("role"),
                        F.when(F.col("turn").isNotNull(), F.coalesce("turn.text", F.lit(""))).alias("text"))


def escaped(text: Column) -> Column:
    """``text`` with a backslash more in every '<|', '<\\|' and so on, so that it holds no control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def format_chats(records: DataFrame, id_column: str = "conv_id", learned: str = "assistant") -> DataFrame:
    """One text per conversation, each turn between start and end marks.

    Returns ``conv_id``, ``layout`` (null if the record fits none), ``text`` and
    ``loss``: start and length, in characters, of the texts to learn, which are those of
    the role ``learned``.  Control strings inside texts are escaped; ``read_chats``
    undoes it.

    Turns are ordered by number (null first), those that share one by role and text.
    A null role or text is empty, and repeated rows are turns of their own; a
    repeated record that holds a whole conversation gives a text of its own.  A
    conversation without turns has an empty text.  Extra columns are ignored; an
    empty input gives no rows.
    """
    head = F.concat(F.lit(START), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit("<|n|>")), F.lit("\n"))
    turns = canonical_turns(records, id_column).withColumn("head", head).withColumn("body", escaped(F.col("text")))
    turns = turns.withColumn("piece", F.concat("head", "body", F.lit(END + "\n")))
    conversation = ["conv_id", "record"]
    before = (Window.partitionBy(*conversation).orderBy("turn", "role", "text")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    end = F.sum(F.length("piece")).over(before)
    body = F.struct((F.col("end") - F.length("piece") + F.length("head")).cast("int").alias("start"),
                    F.length("body").alias("length"))
    part = F.struct("end", "piece", F.when(F.col("role") == learned, body).alias("loss"))
    return (turns.withColumn("end", end).groupBy(*conversation)
            .agg(F.first("layout").alias("layout"),
                 F.sort_array(F.collect_list(F.when(F.col("piece").isNotNull(), part))).alias("parts"))
            .select("conv_id", "layout", F.array_join("parts.piece", "").alias("text"),
                    F.array_compact("parts.loss").alias("loss")))


def read_chats(chats: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """What ``format_chats`` was given, read from its texts.

    Returns ``conv_id``, the columns named in ``keep``, ``turns`` (role, text) and
    ``learned``, all text under the loss mask.
    """
    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substring(piece, F.length(role) + 2, F.length(piece))
        name = F.substring(role, F.lit(len(START) + 1), F.length(role))
        return F.struct(unescaped(F.replace(name, F.lit("<|n|>"), F.lit("\n"))).alias("role"), unescaped(text).alias("text"))

    pieces = F.split("text", r"<\|im_end\|>\n")
    learned = F.transform("loss", lambda s: unescaped(F.substring(F.col("text"), s["start"] + 1, s["length"])))
    return chats.select("conv_id", *keep, F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn).alias("turns"),
                        F.array_join(learned, "").alias("learned"))
