"""Chat formatting that is checked by parsing its own output.

A turn is written as an opening tag with its role, its text, and a closing tag::

    <turn user>
    How are you?</turn>

Each text is first put in as it is and the result is parsed. Where the parser
doesn't recover the turn, because the text holds a tag or looks escaped, the
text is escaped: ``\\`` becomes ``\\\\``, ``<`` becomes ``\\l`` and ``>`` becomes ``\\g``.
The parser undoes that in every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, ROLE_END, CLOSE = "<turn ", ">\n", "</turn>"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    for plain, safe in (("\\", "\\\\"), ("<", "\\l"), (">", "\\g")):
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescaped(text: Column) -> Column:
    """Undoes ``escaped``. Doubled backslashes are taken from the left, so a backslash
    that is left between them starts ``\\l`` or ``\\g``."""
    parts = F.transform(F.split(text, r"\\\\", -1), lambda part: F.replace(
        F.replace(part, F.lit("\\l"), F.lit("<")), F.lit("\\g"), F.lit(">")))
    return F.array_join(parts, "\\")


def rendered(role: Column, text: Column) -> Column:
    """One turn; the role is always escaped, the text is put in as given."""
    return F.concat(F.lit(OPEN), escaped(role), F.lit(ROLE_END), text, F.lit(CLOSE + "\n"))


def parsed(formatted: Column) -> Column:
    """Turns (role, text) of a formatted conversation; text is null where a tag stands
    inside it."""
    parts = F.split(formatted, CLOSE + "\n", -1)

    def turn(part: Column) -> Column:
        head = F.substring_index(part, ROLE_END, 1)
        body = F.substring(part, F.length(head) + len(ROLE_END) + 1, F.length(part))
        return F.struct(unescaped(F.substring(head, len(OPEN) + 1, F.length(head))).alias("role"),
                        F.when(~body.contains(OPEN) & ~body.contains(CLOSE), unescaped(body)).alias("text"))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans) for each conversation of ``turns`` (conv_id, turn,
    role, text).

    loss_spans: array of (start, end) in code points of the formatted text, one for
    each assistant text, without its tags. Rows are ordered by turn, null first, then
    by role and text; repeated rows are turns of their own. Null roles and texts
    count as empty; rows without a conv_id form one conversation.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    tried = parsed(rendered(F.col("role"), F.col("text")))
    source = F.array(F.struct("role", "text"))
    bodies = rows.withColumn("recovered", tried).withColumn(
        "body", F.when(F.col("recovered").eqNullSafe(source), F.col("text")).otherwise(escaped(F.col("text"))))
    lines = bodies.select("conv_id", "turn", "role", "text", F.length("body").alias("size"),
                          rendered(F.col("role"), F.col("body")).alias("line"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = lines.select("conv_id", "role", "size", "line", F.row_number().over(order).alias("at"),
                          F.sum(F.length("line")).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("upto"))
    end = (F.col("upto") - len(CLOSE) - 1).cast("int")
    span = F.when(F.col("role") == TRAINED_ROLE, F.struct((end - F.col("size")).alias("start"), end.alias("end")))
    grouped = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", "line", span.alias("span")))).alias("t"))
    return grouped.select("conv_id", F.array_join("t.line", "").alias("formatted"), F.array_compact("t.span").alias("loss_spans"))


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask, unescaped.

    Spans are cut from a form with four bytes for every character, so that none has to be
    looked for from the start of the text; as an array, that form is made only once.
    """
    wide = F.array_repeat(F.encode(formatted, "UTF-32"), F.size(loss_spans))
    return F.array_join(F.zip_with(loss_spans, wide, lambda s, text: unescaped(F.decode(
        F.substring(text, 4 * s["start"] + 1, 4 * (s["end"] - s["start"])), "UTF-32"))), "")
