"""Render canonical turns as ChatML with a loss mask and parse them back, using only Spark SQL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    collect_list,
    concat,
    left,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from bonusgrid.llm.columns import bind, prefix_sums, with_fields

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def collect_turns(df: DataFrame) -> DataFrame:
    """Group by `conv_id` and collect `role` and `text` into a `turns` array ordered by `turn`.

    A null role or text becomes an empty string. Null turn numbers sort first, and ties are broken
    by role and text. Duplicates are kept. Rows with a null id form one conversation. Other columns
    are dropped. Each conversation becomes one training example, so it must fit in one row.
    """
    fields = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    numbered_turns = collect_list(struct("turn", struct(*fields).alias("said")))
    return df.groupBy("conv_id").agg(sort_array(numbered_turns)["said"].alias("turns"))


def format_chats(chats: DataFrame) -> DataFrame:
    """Render `turns` as ChatML in `formatted`, and add `loss_spans` covering the assistant's text.

    Each span has a zero-based `start` and a `length` in UTF-8 bytes, to suit byte-level tokenisers.
    Texts and roles are escaped to prevent turn injection. Null `turns` produces nulls, and an empty
    array an empty string. Existing output columns are replaced, and all others pass through.
    """

    def build_turn_parts(turn: Column) -> Column:
        role, text = (coalesce(turn[name], lit("")) for name in ("role", "text"))
        return struct(
            concat(lit(TURN_START), url_encode(role), lit("\n")).alias("header"),
            escape(text).alias("body"),
            (role == TRAINED_ROLE).alias("trained"),
        )

    def build_loss_span(turn: Column, end: Column) -> Column:
        length = octet_length(turn.body)
        start = end - len(TURN_END) - length
        return when(turn.trained, struct(start.alias("start"), length.alias("length")))

    def render(turns: Column) -> Column:
        rendered = transform(
            turns, lambda turn: concat(turn.header, turn.body, lit(TURN_END))
        )
        end_offsets = prefix_sums(transform(rendered, lambda text: octet_length(text)))
        return struct(
            array_join(rendered, "").alias("formatted"),
            array_compact(zip_with(turns, end_offsets, build_loss_span)).alias(
                "loss_spans"
            ),
        )

    return with_fields(chats, bind(transform("turns", build_turn_parts), render))


def escape(text: Column) -> Column:
    """Escape control tokens by inserting an extra backslash between `<` and `|`."""
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Remove the backslashes added by `escape`."""
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def parse_turns(formatted: Column) -> Column:
    """Parse ChatML text back into an array of turns."""

    def parse_turn(segment: Column) -> Column:
        role = substring_index(segment, "\n", 1)
        body = substr(
            left(segment, F.length(segment) - len(TURN_END)), F.length(role) + 2
        )
        return struct(url_decode(role).alias("role"), unescape(body).alias("text"))

    segments = split(formatted, rf"\Q{TURN_START}\E")
    return transform(F.filter(segments, lambda _, index: index > 0), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Extract, unescape and concatenate the text covered by `loss_spans`."""

    def concat_spans(data: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return unescape(data.substr(span.start + 1, span.length).cast("string"))

        return array_join(transform(loss_spans, extract_span), "")

    return bind(formatted.cast("binary"), concat_spans)
