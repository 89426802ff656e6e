"""Chat transcripts as training text that can be parsed back exactly.

Grammar::

    conversation := turn*
    turn         := "<|im_start|>" role "\\n" text "<|im_end|>" "\\n"

A text that holds one of the two control strings, or their escaped form,
would not parse back to itself. Each turn is therefore rendered, parsed and
compared with its source, and a turn that differs is rendered again with its
control strings escaped by one backslash, which the parser takes away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_CONTROL = r"<(\\*)\|im_(start|end)\|>"
_ESCAPED = r"<\\(\\*)\|im_(start|end)\|>"
# A role ends at the first line break, so these characters are written as codes in it.
_ROLE_CODES = (("%", "%25"), ("\n", "%0A"), ("<|", "<%7C"))


def escape(text: Column) -> Column:
    """Add one backslash to every control string, escaped ones included."""
    return F.regexp_replace(text, _CONTROL, r"<\\$1|im_$2|>")


def unescape(text: Column) -> Column:
    """Take one backslash from every escaped control string."""
    return F.regexp_replace(text, _ESCAPED, r"<$1|im_$2|>")


def _write_role(role: Column) -> Column:
    for char, code in _ROLE_CODES:
        role = F.replace(role, F.lit(char), F.lit(code))
    return role


def _read_role(role: Column) -> Column:
    for char, code in reversed(_ROLE_CODES):
        role = F.replace(role, F.lit(code), F.lit(char))
    return role


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), _write_role(role), F.lit("\n"), text, F.lit(END + "\n"))


def parse(formatted: Column) -> Column:
    """The turns of a rendered conversation: an array of (role, text)."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        body = F.substr(piece, F.length(role) + 2)
        return F.struct(_read_role(role).alias("role"),
                        unescape(F.substring_index(body, END, 1)).alias("text"))

    return F.transform(pieces, turn)


def _parses_back(rendered: Column, role: Column, text: Column) -> Column:
    return parse(rendered) == F.array(F.struct(role.alias("role"), text.alias("text")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render every conversation and mark the text that a model is trained on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Null roles and texts count as empty. Turns are ordered by
    ``turn`` (null first), equal ones by role and text, and repeated rows stay.
    Rows with a null ``conv_id`` form one conversation.

    Returns ``conv_id``, ``n_turns``, ``formatted`` and ``loss``: for each turn
    its length in ``formatted`` and, for assistant turns, where the text to
    learn begins in the turn and how long it is (else null), in characters.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    role, text = F.col("role"), F.col("text")
    plain = _render(role, text)
    rows = (rows.withColumn("body", F.when(_parses_back(plain, role, text), text).otherwise(escape(text)))
            .withColumn("rendered", _render(role, F.col("body"))))
    exact = _parses_back(F.col("rendered"), role, text)
    assistant = role == "assistant"
    rows = rows.select(
        "conv_id", "turn", "role", "text",
        F.when(exact, F.col("rendered")).otherwise(F.raise_error(F.lit("a turn does not parse back"))).alias("rendered"),
        F.length("rendered").alias("length"),
        F.when(assistant, F.length(F.lit(START + "assistant\n"))).alias("loss_start"),
        F.when(assistant, F.length("body")).alias("loss_length"))
    ordered = F.sort_array(F.collect_list(F.struct(
        "turn", "role", "text", "rendered", "length", "loss_start", "loss_length")))
    return (rows.groupBy("conv_id").agg(ordered.alias("t"))
            .select("conv_id", F.size("t").cast("long").alias("n_turns"),
                    F.array_join("t.rendered", "").alias("formatted"),
                    F.transform("t", lambda t: F.struct(t["length"].alias("length"), t["loss_start"].alias("start"),
                                                        t["loss_length"].alias("loss_length"))).alias("loss")))


def loss_text(formatted: Column, loss: Column) -> Column:
    """The text under the loss mask, unescaped and joined."""
    # Cutting the conversation at its turns first keeps the work linear in its length.
    turns = F.split(formatted, r"(?=<\|im_start\|>)")

    def learnt(turn: Column, i: Column) -> Column:
        mask = F.get(loss, i)
        return F.when(mask["start"].isNotNull(), unescape(F.substr(turn, mask["start"] + 1, mask["loss_length"])))

    return F.array_join(F.transform(turns, learnt), "")


def summarise(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from the formatted text alone."""
    turns = parse(F.col("formatted"))
    whole = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (formatted.select("conv_id", F.size(turns).cast("long").alias("n_turns"),
                             F.sha2(whole, 256).alias("turns_sha256"),
                             loss_text(F.col("formatted"), F.col("loss")).alias("learnt"),
                             F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", "n_turns", "turns_sha256", F.length("learnt").cast("long").alias("loss_chars"),
                    F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars"))
