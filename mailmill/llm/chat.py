"""Format conversations as training text with a loss mask and attachment placeholders, in pure Spark SQL.

Each turn is rendered as `<turn>ROLE<body>CONTENT</turn>` followed by a newline. The content is a list
of typed parts, one per line: text appears verbatim, and attachments as `<image>`, `<audio>` or `<document>`.
Control tags inside a role or text are escaped by inserting a backslash after the `<`, even if
backslashes are already there. This prevents turn injection and keeps the escaping reversible.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    greatest,
    lit,
    lower,
    posexplode,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

from mailmill.operators.joins import Lookup
from mailmill.operators.ordering import running
from mailmill.sources.scratch import stage

PARTS_SCHEMA = "array<struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"

TURN = "<turn>"
BODY = "<body>"
TURN_END = "</turn>\n"
_MAX_ATTACHMENT_TOKENS = 2**31 - 1
_CONTROL_TAG_PATTERN = r"(?=\\*+(?:/?turn|body|image|audio|document)>)"


def escape(text: Column) -> Column:
    return regexp_replace(coalesce(text, lit("")), "<" + _CONTROL_TAG_PATTERN, r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\" + _CONTROL_TAG_PATTERN, "<")


@dataclass(frozen=True)
class PartVisitor:
    """Renders a typed part as an output piece. Subclass it for models that count tokens differently.

    A null type is treated as text, and an unknown type as a document. An attachment whose size is missing,
    non-positive or too large (2 ** 31 tokens or more) falls back to `default_tokens` and sets `is_guess`.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 512
    default_tokens: int = 256

    def visit(self, part: Column) -> Column:
        kind = coalesce(lower(part["type"]), lit("text"))
        cases = when(kind == "text", self.visit_text(part)).when(
            kind == "image", self.visit_image(part)
        )
        return cases.when(kind == "audio", self.visit_audio(part)).otherwise(
            self.visit_document(part)
        )

    def visit_text(self, part: Column) -> Column:
        return _make_piece(escape(part["text"]), "text")

    def visit_image(self, part: Column) -> Column:
        patches_x, patches_y = (
            ceil(greatest(part[dim], lit(0)) / self.patch_pixels)
            for dim in ("width", "height")
        )
        return self.placeholder("image", part, patches_x * patches_y)

    def visit_audio(self, part: Column) -> Column:
        return self.placeholder(
            "audio", part, ceil(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return self.placeholder(
            "document", part, part["pages"].cast("long") * self.tokens_per_page
        )

    def placeholder(self, kind: str, part: Column, n_tokens: Column) -> Column:
        valid_count = when(n_tokens.between(1, _MAX_ATTACHMENT_TOKENS), n_tokens)
        piece = _make_piece(
            lit(f"<{kind}>"),
            kind,
            part["uri"],
            coalesce(valid_count, lit(self.default_tokens)),
        )
        return piece.withField("is_guess", valid_count.isNull())


def text_parts(text: Column) -> Column:
    """Wrap plain text in a single-element parts array."""
    return array(struct(lit("text"), text, *[lit(None)] * 5)).cast(PARTS_SCHEMA)


def format_conversations(
    turns: DataFrame,
    parts: Column | None = None,
    visitor: PartVisitor = PartVisitor(),
    trained_roles: tuple[str, ...] = ("assistant",),
    segment_turns: int = 256,
) -> DataFrame:
    """Aggregate turns into `(conv_id, segment, n_turns, text, loss_spans, attachments, attachment_tokens)` rows.

    `turns` needs `conv_id`, `turn` and `role`, plus `text` unless `parts` (of type `PARTS_SCHEMA`) is given.
    Conversations are split into one row per segment of at most `segment_turns` turns, so a very long one
    is never collected in a single task. Concatenating the texts in `segment` order gives the full
    conversation. `loss_spans` covers the text parts of `trained_roles`. `attachments` lists each
    placeholder's `kind`, `uri`, expanded `n_tokens` and `is_guess` flag. In both, `start` (zero-based) and
    `length` are measured in code points of the segment's `text`.

    Null roles, texts and parts are treated as empty. Null turn numbers sort last, and ties are broken by
    role and content. Duplicate rows are kept. Turns with a null `conv_id` form one conversation. Long turns
    are never split or truncated. Empty input produces empty output. Other columns are dropped.
    """
    parts = text_parts(col("text")) if parts is None else parts.cast(PARTS_SCHEMA)
    turns = turns.select(
        "conv_id",
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce(parts, array().cast(PARTS_SCHEMA)).alias("parts"),
    )

    window = Window.partitionBy("conv_id", "segment")
    turns = _with_segments(turns, segment_turns).withColumn(
        "place", row_number().over(window.orderBy(_turn_sort_order()))
    )
    pieces = turns.select("*", posexplode(_turn_pieces(visitor)).alias("step", "piece"))
    length = F.length("piece.text").cast("long")
    end = F.sum(length).over(
        window.orderBy("place", "step").rowsBetween(Window.unboundedPreceding, 0)
    )
    in_loss_mask = col("role").isin(*trained_roles) & (col("piece.kind") == "text")
    piece_with_span = struct(
        (end - length).alias("start"),
        length.alias("length"),
        in_loss_mask.alias("trained"),
        "piece.*",
    )

    segments = pieces.select(
        "conv_id", "segment", "place", piece_with_span.alias("piece")
    ).groupBy("conv_id", "segment")
    segments = segments.agg(
        F.max("place").alias("n_turns"),
        sort_array(collect_list("piece")).alias("pieces"),
    )
    loss_spans = _select_pieces(
        lambda piece: piece["trained"] & (piece["length"] > 0), "start", "length"
    )
    attachments = _select_pieces(
        lambda piece: piece["n_tokens"] > 0,
        "start",
        "length",
        "kind",
        "uri",
        "n_tokens",
        "is_guess",
    )
    return segments.select(
        "conv_id",
        "segment",
        col("n_turns").cast("long"),
        array_join("pieces.text", "").alias("text"),
        loss_spans.alias("loss_spans"),
        attachments.alias("attachments"),
        aggregate(
            "pieces.n_tokens", lit(0).cast("long"), lambda total, n: total + n
        ).alias("attachment_tokens"),
    )


def _turn_sort_order() -> list[Column]:
    return [asc_nulls_last("turn"), asc("role"), asc("parts")]


def _with_segments(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add a `segment` struct: `block` buckets turn numbers, and `part` splits blocks larger than `max_turns`.

    Null or duplicate turn numbers can make a block oversized. Only turns in those blocks are ranked,
    using ranges that can be distributed across any number of tasks.
    """
    block = coalesce(floor(col("turn") / max_turns), lit(2**63 - 1))
    turns = turns.withColumn("crowd", xxhash64("conv_id", block))
    oversized_blocks = turns.groupBy("crowd").count().filter(col("count") > max_turns)
    if oversized_blocks.isEmpty():
        segmented = turns.withColumn("part", lit(0))
    else:
        joined = Lookup(stage(oversized_blocks), "crowd").join(
            turns, "left", spread_by=["turn", "role", "parts"]
        )
        turns_to_rank = joined.filter("count is not null").withColumn("rank", lit(1))
        ranked = running(turns_to_rank, ["conv_id", *_turn_sort_order()], rank=F.sum)
        segmented = joined.filter("count is null").unionByName(
            ranked, allowMissingColumns=True
        )
        segmented = segmented.withColumn(
            "part", floor((coalesce("rank", lit(1)) - 1) / max_turns)
        )
    return segmented.withColumn(
        "segment", struct(block.alias("block"), col("part").cast("long").alias("part"))
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into one `(role, text)` struct per turn, leaving placeholders intact."""

    def parse_turn(raw_turn: Column) -> Column:
        role = substr(substring_index(raw_turn, BODY, 1), lit(len(TURN) + 1))
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(raw_turn, BODY, -1)).alias("text"),
        )

    return transform(
        F.filter(split(text, TURN_END), lambda raw_turn: raw_turn != ""), parse_turn
    )


def masked_text(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by `loss_spans`, concatenated without a separator."""
    return array_join(
        transform(
            loss_spans, lambda span: unescape(substr(text, span.start + 1, span.length))
        ),
        "",
    )


def _make_piece(
    text: Column, kind: str, uri: Column | None = None, n_tokens: Column | None = None
) -> Column:
    uri = lit(None) if uri is None else uri
    n_tokens = lit(0) if n_tokens is None else n_tokens
    fields = (
        text.alias("text"),
        lit(kind).alias("kind"),
        uri.cast("string").alias("uri"),
    )
    return struct(
        *fields, n_tokens.cast("long").alias("n_tokens"), lit(False).alias("is_guess")
    )


def _turn_pieces(visitor: PartVisitor) -> Column:
    def render_part(part: Column, index: Column) -> Column:
        piece = visitor.visit(part)
        return when(index == 0, array(piece)).otherwise(
            array(_make_piece(lit("\n"), "markup"), piece)
        )

    header = _make_piece(concat(lit(TURN), escape(col("role")), lit(BODY)), "markup")
    content = flatten(transform("parts", render_part))
    return concat(array(header), content, array(_make_piece(lit(TURN_END), "markup")))


def _select_pieces(predicate: Callable[[Column], Column], *fields: str) -> Column:
    filtered = F.filter("pieces", predicate)
    return transform(
        filtered, lambda piece: struct(*(piece[name].alias(name) for name in fields))
    )
