r"""Format conversations as training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are context and
only the reply is trainable.  A turn is written

    ### role: text</turn>

and a line feed.  Inside roles and texts a backslash goes before every backslash and into
every control string ("###" becomes "#\##", "</turn>" becomes "<\/turn>"), so control strings mark turns
only, and removing the backslashes gives the text back exactly.

Expanding a conversation of n turns gives about n * n / 2 formatted turns; that is what the
method asks for.

Defined results: null roles and texts count as empty; turns go by number, null first, and ties by
role and text; repeated rows are turns of their own; a null conversation id is one conversation;
an empty table gives an empty table; other input columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</turn>\n"


def escape(text: Column) -> Column:
    text = F.regexp_replace(text, r"\\", r"\\\\")
    return F.regexp_replace(F.regexp_replace(text, "#(?=##)", r"#\\"), "<(?=/turn>)", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def head(role: Column) -> Column:
    return F.concat(F.lit("### "), F.regexp_replace(escape(role), ":", r"\\:"), F.lit(": "))


def expand(turns: DataFrame, target_role: str = "assistant", keep_rest: bool = True, conv_id: str = "conv_id",
           turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Examples: conv_id, example (place of its last turn), formatted, loss_start and loss_chars.

    The trainable reply is ``loss_chars`` code points of ``formatted`` from ``loss_start``, counted
    from 0.  Turns after the last reply come as one example without a trainable part, unless
    ``keep_rest`` is off.
    """
    row = F.struct(F.col("turn"), F.col("role"), F.col("text"))
    said = turns.select(turns[conv_id].alias("conv_id"), turns[turn].alias("turn"),
                        F.coalesce(turns[role], F.lit("")).alias("role"), F.coalesce(turns[text], F.lit("")).alias("text"))
    whole = said.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    written = F.transform("turns", lambda t: F.struct(
        (t["role"] == target_role).alias("trained"), head(t["role"]).alias("head"), escape(t["text"]).alias("body")))
    examples = whole.select("conv_id", written.alias("turns")).select("conv_id", "turns", F.posexplode("turns").alias("example", "last"))
    examples = examples.where(F.col("last.trained") | (F.lit(keep_rest) & (F.col("example") == F.size("turns") - 1)))
    context = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("example")),
                                       lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    examples = examples.select("conv_id", "example", F.concat(context, F.col("last.head")).alias("before"), "last")
    return examples.select(
        "conv_id", "example", F.concat("before", "last.body", F.lit(END)).alias("formatted"),
        F.char_length("before").alias("loss_start"),
        F.when(F.col("last.trained"), F.char_length("last.body")).otherwise(0).alias("loss_chars"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example as an array of (role, text)."""
    return F.transform(F.filter(F.split(formatted, END), lambda x: x != ""), lambda x: F.struct(
        unescape(F.regexp_extract(x, r"(?s)^### ((?:[^\\:]|\\.)*): ", 1)).alias("role"),
        unescape(F.regexp_replace(x, r"(?s)^### (?:[^\\:]|\\.)*: ", "")).alias("text")))


def describe_examples(examples: DataFrame) -> DataFrame:
    """Per conversation, digests of what its examples hold: all turns, and the text under the loss mask."""
    loss = unescape(F.expr("substring(formatted, loss_start + 1, loss_chars)"))
    whole = examples.select("conv_id", "example", F.char_length("formatted").alias("n"), loss.alias("loss"), "formatted")
    per = whole.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("longest"), F.sum("n").alias("formatted_chars"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))), lambda x: x["loss"]), "").alias("loss"))
    per = per.withColumn("turns", read_turns(F.col("longest")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return per.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                      F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                      F.char_length("loss").cast("long").alias("loss_chars"),
                      F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
                      F.col("formatted_chars").cast("long").alias("formatted_chars"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Expand conversations into examples and describe what can be read back from them."""
    return describe_examples(expand(turns))
