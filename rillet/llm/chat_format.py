"""Chat formatting with typed content parts.

A message is a list of parts: text, image, audio or document.  A visitor flattens
each part, in order, into the text of its turn: text is escaped, every other part
becomes a placeholder, is listed as an attachment and counts the tokens it expands
to.  The turns of a conversation are joined into one string:

    ### user: What is this? <|image 0.1|></turn>
    ### assistant: A bridge.</turn>

Inside texts and roles the template's control strings are escaped, so a message
that quotes them can't open or close a turn, and ``parse`` gets every text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, AFTER_ROLE, END = "### ", ": ", "</turn>"
#: Control strings and what stands for them in texts.  The escape sign comes first:
#: afterwards every backslash belongs to one of these codes, so they can be undone in reverse order.
ESCAPES = (("\\", "\\b"), (END, "\\e"), (TURN, "\\h"), ("<|", "\\p"))
ROLE_ESCAPES = (*ESCAPES, (":", "\\c"))
KIND_ESCAPES = (*ESCAPES, ("|>", "\\q"))
#: Stands between two text parts, so that they can't form a control string together.
JOINT = "\\j"
#: Tokens that a part expands to when it doesn't state its own number.
PART_TOKENS = {"image": 576, "audio": 750, "document": 1024}
PARTS = "array<struct<kind:string,text:string,ref:string,tokens:bigint>>"


def _escape(text: Column, codes=ESCAPES) -> Column:
    for plain, code in codes:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def _unescape(text: Column, codes=ESCAPES) -> Column:
    text = F.replace(text, F.lit(JOINT), F.lit(""))
    for plain, code in reversed(codes):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def text_parts(text: Column) -> Column:
    """A plain message as a list of one text part."""
    return F.array(
        F.struct(
            F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
            F.lit(None).cast("bigint").alias("tokens"),
        )
    )


def _tokens(part: Column) -> Column:
    usual = F.lit(0).cast("bigint")
    for kind, tokens in PART_TOKENS.items():
        usual = F.when(part["kind"] == kind, F.lit(tokens).cast("bigint")).otherwise(usual)
    return F.coalesce(part["tokens"], usual)


def _visit(turn: Column) -> Column:
    """A turn's flat text and its attachments."""
    name = lambda part, i: F.concat_ws("", _escape(part["kind"], KIND_ESCAPES), F.lit(" "), turn["seq"].cast("string"), F.lit("."), i.cast("string"))
    is_text = lambda part: F.coalesce(part["kind"], F.lit("text")) == "text"
    joint = lambda i: F.when((i > 0) & is_text(F.get(turn["parts"], i - 1)), F.lit(JOINT)).otherwise("")
    flat = F.transform(
        turn["parts"],
        lambda part, i: F.when(is_text(part), F.concat(joint(i), _escape(F.coalesce(part["text"], F.lit(""))))).otherwise(
            F.concat(F.lit("<|"), name(part, i), F.lit("|>"))
        ),
    )
    attached = F.transform(
        turn["parts"],
        lambda part, i: F.when(
            ~is_text(part),
            F.struct(name(part, i).alias("name"), part["kind"].alias("kind"), part["ref"].alias("ref"), _tokens(part).alias("tokens")),
        ),
    )
    return F.struct(turn["role"].alias("role"), F.array_join(flat, "").alias("flat"), F.array_compact(attached).alias("attached"))


def format_conversations(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: formatted, loss_spans, attachments and attachment_tokens.

    ``messages`` has conv_id, turn, role and parts.  ``loss_spans`` are the (start,
    end) code points of the texts of role ``learn_from`` inside ``formatted``, end
    exclusive, without the template's own characters.

    Turns are taken by ``turn``, null first; ties by role, then content, so any order
    of the rows gives the same result.  Null roles, parts and texts count as
    empty; a null ``conv_id`` is a conversation of its own.  Repeated rows are repeated
    turns.  Other columns are ignored; empty input gives no rows.
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(PARTS)).cast(PARTS)
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts"))
    grouped = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("rows"))
    turns = F.transform(
        "rows", lambda r, i: _visit_row(r, i)
    )
    head = lambda t: F.concat(F.lit(TURN), _escape(t["role"], ROLE_ESCAPES), F.lit(AFTER_ROLE))
    visited = grouped.select("conv_id", turns.alias("turns"))
    pieces = visited.select(
        "conv_id", "turns",
        F.transform("turns", lambda t: F.concat(head(t), t["flat"], F.lit(END + "\n"))).alias("pieces"),
    )
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"))
    spans = F.aggregate(
        F.transform(
            "turns",
            lambda t: F.struct(
                F.char_length(head(t)).cast("bigint").alias("head"), F.char_length(t["flat"]).cast("bigint").alias("body"),
                (t["role"] == learn_from).alias("learn"),
            ),
        ),
        start,
        lambda acc, t: F.struct(
            (acc["at"] + t["head"] + t["body"] + len(END) + 1).alias("at"),
            F.when(
                t["learn"],
                F.array_append(
                    acc["spans"],
                    F.struct((acc["at"] + t["head"]).alias("start"), (acc["at"] + t["head"] + t["body"]).alias("end")),
                ),
            ).otherwise(acc["spans"]).alias("spans"),
        ),
        lambda acc: acc["spans"],
    )
    attachments = F.flatten(F.transform("turns", lambda t: t["attached"]))
    return pieces.select(
        "conv_id", F.array_join("pieces", "").alias("formatted"), spans.alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("bigint"), lambda a, x: a + x["tokens"]).alias("attachment_tokens"),
    )


def _visit_row(row: Column, seq: Column) -> Column:
    return _visit(F.struct(seq.alias("seq"), row["role"].alias("role"), row["parts"].alias("parts")))


def parse(formatted: Column) -> Column:
    """The (role, text) of every turn of a formatted conversation, unescaped; placeholders stay in the text."""
    blocks = F.split(formatted, END + "\n", -1)
    blocks = F.slice(blocks, 1, F.size(blocks) - 1)
    return F.transform(
        blocks,
        lambda b: F.struct(
            _unescape(F.substring(b, F.lit(len(TURN) + 1), _locate(b) - F.lit(len(TURN) + 1)), ROLE_ESCAPES).alias("role"),
            _unescape(F.substring(b, _locate(b) + F.lit(len(AFTER_ROLE)), F.char_length(b))).alias("text"),
        ),
    )


def _locate(block: Column) -> Column:
    """Position of the separator after the role, from 1."""
    return F.position(F.lit(AFTER_ROLE), block)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations say, taken from the strings and loss spans alone.

    Per conversation: n_turns, turns_sha256 (role and text of each turn, each ended by
    a line break), loss_chars and loss_sha256 (all text that is learned from) and
    formatted_chars.  Equal digests of two formats mean that no text was changed.
    """
    said = F.transform(parse(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(
        "loss_spans",
        lambda s: _unescape(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))),
    )
    rows = formatted.select(
        "conv_id", said.alias("said"), F.array_join(learned, "").alias("learned"), F.char_length("formatted").alias("chars")
    )
    return rows.select(
        "conv_id", F.size("said").cast("long").alias("n_turns"),
        F.sha2(F.array_join("said", ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"),
    )
