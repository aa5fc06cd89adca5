"""Format multimodal conversations as training text using only built-in DataFrame functions.

::

    <s>[user]What is on this? <image:0></s><s>[assistant]A brass lamp.</s>

A visitor maps each part of a turn to text or a numbered placeholder. Reserved template characters
in text and roles are escaped as XML entities, so content cannot terminate a turn or spoof an
attachment, and `parse_turns` recovers it exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_TYPE = "struct<type string, text string, uri string, width int, height int, seconds double, pages int>"
ASSISTANT = "assistant"

_TURN_START = "<s>["
_ROLE_END = "]"
_TURN_END = "</s>"
# Escape the ampersand first, since the other entities contain it.
_ENTITIES = (("&", "&amp;"), ("<", "&lt;"), ("[", "&#91;"), ("]", "&#93;"))


@dataclass(frozen=True)
class PartVisitor:
    """Classify each content part and compute how many tokens it expands to.

    Override a ``visit_`` method to support another encoder. Parts with an unknown or null type are
    treated as text. Attachments with a null, non-positive or non-finite size count as one token.

    Attributes:
        patch_pixels: Side length of the square image patch that maps to one token.
        tokens_per_second: Frame rate of the audio encoder.
        tokens_per_page: Number of tokens per document page.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Return a (``kind``, ``tokens``) struct for the part."""
        handlers = {
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }

        def build_result(kind: str, tokens: Column) -> Column:
            return F.struct(
                F.lit(kind).alias("kind"), tokens.cast("bigint").alias("tokens")
            )

        cases = [
            F.when(
                part["type"] == kind,
                build_result(kind, F.greatest(handler(part), F.lit(1))),
            )
            for kind, handler in handlers.items()
        ]
        return F.coalesce(
            *cases, build_result("text", F.zeroifnull(self.visit_text(part)))
        )

    def visit_text(self, part: Column) -> Column:
        """Estimate one token per four bytes, since no tokenizer runs here."""
        return F.ceil(F.octet_length(part["text"]) / 4)

    def visit_image(self, part: Column) -> Column:
        """Count one token per patch, including partial patches at the edges."""
        patch_cols, patch_rows = (
            F.ceil(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return F.when(patch_cols > 0, patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        """Count one token per frame, rounding up."""
        frames = part["seconds"] * self.tokens_per_second
        return F.when(frames.try_cast("int").isNotNull(), F.ceil(frames))

    def visit_document(self, part: Column) -> Column:
        """Count a fixed number of tokens per page."""
        return part["pages"].cast("bigint") * self.tokens_per_page


def to_text_turns(messages: DataFrame) -> DataFrame:
    """Convert plain ``text`` messages to turns with a single text element in ``parts``."""
    null_fields = [F.lit(None)] * (PART_TYPE.count(",") - 1)
    part = F.struct(F.lit("text"), "text", *null_fields).cast(PART_TYPE)
    return messages.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def format_conversations(
    turns: DataFrame, visitor: PartVisitor = PartVisitor(), segment_turns: int = 1024
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of `PART_TYPE`).

    Returns one row per ``conv_id`` and ``segment`` (the turn number divided by ``segment_turns``),
    so very long conversations are split across rows and tasks. Each row contains:

    * ``formatted``: the rendered text;
    * ``loss_spans``: the zero-based ``start`` and ``length``, in code points, of each assistant text;
    * ``attachments``: the ``number``, ``kind``, ``uri``, ``start`` offset and expanded ``tokens``
      count of each placeholder, in order;
    * ``expanded_tokens``: the total token count of all parts.

    Null roles, text and parts arrays are treated as empty. Rows with a null ``conv_id`` form one
    conversation, and rows with a null ``turn`` form their conversation's null segment. Turns are
    not deduplicated; ties on turn number are broken by role and parts. Other columns are ignored.
    Requires one shuffle.
    """
    segment_window = Window.partitionBy("conv_id", "segment")
    preceding_window = segment_window.orderBy("position", "place").rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_text = F.col("visit.kind") == "text"
    is_last = F.col("place") >= F.size("parts") - 1
    turn_header = F.concat(F.lit(_TURN_START), escape(F.col("role")), F.lit(_ROLE_END))
    placeholder = F.format_string("<%s:%d>", "visit.kind", "number")
    rendered_parts = (
        turns.select(
            "conv_id",
            "turn",
            F.call_function("div", F.col("turn"), F.lit(segment_turns)).alias(
                "segment"
            ),
            F.coalesce("role", F.lit("")).alias("role"),
            "parts",
        )
        .withColumn(
            "position",
            F.row_number().over(segment_window.orderBy("turn", "role", "parts")),
        )
        .select("*", F.posexplode_outer("parts").alias("place", "part"))
        .withColumns(
            {
                "visit": visitor.visit(F.col("part")),
                "opening": F.when(F.col("place") > 0, "").otherwise(turn_header),
                "closing": F.when(~is_last, "").otherwise(_TURN_END),
            }
        )
        .withColumn("number", F.count_if(~is_text).over(preceding_window))
        .withColumn(
            "body", F.when(is_text, escape(F.col("part.text"))).otherwise(placeholder)
        )
        .withColumn("piece", F.concat("opening", "body", "closing"))
        .withColumn(
            "start",
            F.zeroifnull(F.sum(F.length("piece")).over(preceding_window))
            + F.length("opening"),
        )
    )

    def collect_sorted(condition: Column, *fields: Column | str) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.struct(*fields))))

    is_loss_span = is_text & (F.col("role") == ASSISTANT) & (F.col("body") != "")
    return rendered_parts.groupBy("conv_id", "segment").agg(
        F.array_join(
            collect_sorted(F.lit(True), "position", "place", "piece").piece, ""
        ).alias("formatted"),
        collect_sorted(is_loss_span, "start", F.length("body").alias("length")).alias(
            "loss_spans"
        ),
        collect_sorted(
            ~is_text, "number", "visit.kind", "part.uri", "start", "visit.tokens"
        ).alias("attachments"),
        F.sum("visit.tokens").alias("expanded_tokens"),
    )


def escape(text: Column) -> Column:
    """Escape reserved template characters as XML entities. Null becomes an empty string."""
    return reduce(_replace, _ENTITIES, F.coalesce(text, F.lit("")))


def unescape(text: Column) -> Column:
    """Restore the characters replaced by `escape`."""
    return reduce(_replace, [pair[::-1] for pair in reversed(_ENTITIES)], text)


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of (``role``, ``text``), leaving placeholders in the text."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, _ROLE_END, 1)
        role = F.substr(header, F.lit(len(_TURN_START) + 1))
        text = F.substring_index(turn, _ROLE_END, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, _TURN_END), ""), parse_turn)


def extract_loss_text(formatted: Column, spans: Column) -> Column:
    """Extract and unescape the text of each span, then concatenate it without separators."""

    def read_span(utf32: Column, span: Column) -> Column:
        # Include the preceding character so the decoder does not drop a leading byte order mark.
        span_bytes = F.substring(
            utf32, (4 * span.start - 3).cast("int"), 4 * (span.length + 1)
        )
        return unescape(F.substr(F.decode(span_bytes, "UTF-32"), F.lit(2)))

    # UTF-32 is fixed width, so a span can be located without scanning the preceding characters.
    encoded = F.array(F.encode(formatted, "UTF-32"))
    return F.array_join(
        F.transform(
            encoded, lambda utf32: F.transform(spans, lambda s: read_span(utf32, s))
        )[0],
        "",
    )


def _replace(text: Column, pair: tuple[str, str]) -> Column:
    return F.replace(text, *map(F.lit, pair))
