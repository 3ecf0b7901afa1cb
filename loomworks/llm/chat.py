"""Chat conversations as training text, built from typed content parts with SQL functions only.

A turn's content is a list of parts: text, images, audio and documents. Each part becomes one
piece of the output, in order: text as it is, an attachment as a placeholder with a record of its
reference and of the tokens that the model later puts in its place.

    <|im_start|>user
    What is this?<|image|><|im_end|>
    <|im_start|>assistant
    A cat.<|im_end|>

Control strings begin with ``<|``. Within texts and roles every ``<`` is written ``<.``, so that no
text can contain one, and :func:`read_turns` gives back exactly what went in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
START, END = "<|im_start|>", "<|im_end|>\n"
# An image takes a token for each patch of this many pixels squared.
IMAGE_PATCH = 28
AUDIO_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 1024


def text_part(text: Column) -> Column:
    """Content that is one text part."""
    rest = ", ".join(f"cast(null as {kind})" for kind in ("string", "int", "int", "double", "int"))
    return F.array(F.struct(F.lit("text"), text, *(F.expr(x) for x in rest.split(", ")))).cast(f"array<{PART}>")


def _escape(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<"), F.lit("<."))


def _unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<."), F.lit("<"))


def _piece(text: Column, learned: Column | bool = False, part: Column | None = None) -> Column:
    """One stretch of output; ``part`` if it stands for an attachment."""
    nothing = F.lit(None)
    patches = [F.ceil(F.greatest(F.coalesce(part[side], F.lit(0)), F.lit(1)) / IMAGE_PATCH) for side in ("width", "height")] if part is not None else []
    tokens = (
        nothing
        if part is None
        else F.when(part["kind"] == "image", patches[0] * patches[1])
        .when(part["kind"] == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * AUDIO_TOKENS_PER_SECOND))
        .otherwise(F.coalesce(part["pages"], F.lit(1)) * TOKENS_PER_PAGE)
    )
    return F.struct(
        text.alias("text"),
        (F.lit(learned) if isinstance(learned, bool) else learned).alias("learned"),
        (nothing if part is None else part["kind"]).cast("string").alias("kind"),
        (nothing if part is None else part["ref"]).cast("string").alias("ref"),
        tokens.cast("long").alias("tokens"),
    )


def _pieces(turn: Column) -> Column:
    """A turn's header, its parts in order, and its end."""
    role = F.replace(_escape(turn["role"]), F.lit("\n"), F.lit("<n"))
    is_text = lambda part: F.coalesce(part["kind"], F.lit("text")) == "text"
    return F.concat(
        F.array(_piece(F.concat(F.lit(START), role, F.lit("\n")))),
        F.transform(
            F.coalesce(turn["content"], F.array().cast(f"array<{PART}>")),
            lambda part: F.when(
                is_text(part), _piece(_escape(part["text"]), F.coalesce(turn["role"] == "assistant", F.lit(False)))
            ).otherwise(_piece(F.concat(F.lit("<|"), _escape(part["kind"]), F.lit("|>")), False, part)),
        ),
        F.array(_piece(F.lit(END))),
    )


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation from ``conv_id, turn, role, content`` (a list of ``PART``).

    Returns ``conv_id``, ``formatted``, ``loss_spans`` (start and length in code points of each
    assistant text, in order) and ``attachments`` (start of the placeholder, kind, reference and
    expanded tokens, in order). Other columns are ignored.

    Turns come by number, those without one first; ties by role and content, and repeated rows
    each count. Null roles, contents and texts are empty. Rows without ``conv_id`` form one
    conversation. An attachment of a kind not known counts as a document.
    """
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "content"))).alias("turns"))
    before = Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (
        whole.select("conv_id", F.posexplode(F.flatten(F.transform("turns", _pieces))).alias("at", "piece"))
        .select("conv_id", "at", "piece.*")
        .withColumn("length", F.length("text").cast("long"))
        .withColumn("start", F.coalesce(F.sum("length").over(before), F.lit(0)))
    )
    in_order = lambda *columns: F.array_sort(F.collect_list(F.struct("at", *columns)))
    without_place = lambda name, *columns: F.transform(name, lambda x: F.struct(*(x[c].alias(c) for c in columns)))
    return (
        pieces.groupBy("conv_id")
        .agg(
            in_order("text").alias("texts"),
            F.array_sort(F.collect_list(F.when(F.col("learned"), F.struct("at", "start", "length")))).alias("spans"),
            F.array_sort(F.collect_list(F.when(F.col("kind").isNotNull(), F.struct("at", "start", "kind", "ref", "tokens")))).alias("others"),
        )
        .select(
            "conv_id",
            F.array_join(F.transform("texts", lambda x: x["text"]), "").alias("formatted"),
            without_place("spans", "start", "length").alias("loss_spans"),
            without_place("others", "start", "kind", "ref", "tokens").alias("attachments"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """Role and text of each turn of a formatted conversation; placeholders stay in the text."""
    # What stands before the first header is empty.
    parts = F.split(formatted, r"<\|im_start\|>")
    each = F.slice(parts, F.lit(2), F.size(parts))
    return F.transform(
        each,
        lambda turn: F.struct(
            _unescape(F.replace(F.substring_index(turn, "\n", 1), F.lit("<n"), F.lit("\n"))).alias("role"),
            _unescape(
                F.regexp_replace(F.regexp_replace(turn, r"\A[^\n]*\n", ""), r"<\|im_end\|>\n\z", "")
            ).alias("text"),
        ),
    )


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, joined in order."""
    under = F.transform(loss_spans, lambda s: formatted.substr((s["start"] + 1).cast("int"), s["length"].cast("int")))
    return _unescape(F.array_join(under, ""))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, all read back from the output."""
    text, spans = F.col("formatted"), F.col("loss_spans")
    parsed = format_chats(turns).select(
        "conv_id", "formatted", read_turns(text).alias("turns"), read_loss_text(text, spans).alias("loss")
    )
    each = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(each, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
