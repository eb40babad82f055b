r"""Conversation formatting for training, with round-trip validation.

    conversation = { "### " label ": " content "</turn>" line-feed }
    label        = "System" | "User" | "Assistant" | "=" percent-encoded-role

Content ends at the first delimiter, `</turn>` or `### `. Within content, a backslash escapes `\`,
`/` or `#`. Each turn is rendered, parsed and compared with its source at increasing escape levels
until the two match. This leaves most text unchanged and prevents content from injecting a turn.
Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillboard.functions.arithmetic import let
from skillboard.llm.documents import text_or_empty, with_struct_fields

_STANDARD_ROLES = ("system", "user", "assistant")
_END_OF_TURN = "</turn>\n"
_TURN_PATTERN = r"(?s)### ([^:\s]+): (.*?)(?:</turn>|(?=### )|\z)"
# Matches the character to escape in each delimiter: `<\/turn>` and `##\# `.
_DELIMITER_ESCAPE_PATTERN = r"(?<=<)/(?=turn>)|(?<=##)#(?= )"
_ESCAPE_LEVELS = (_DELIMITER_ESCAPE_PATTERN, rf"{_DELIMITER_ESCAPE_PATTERN}|\\")
_SPANS_TYPE = "array<struct<start: int, length: int>>"


def format_conversations(
    turns: DataFrame, target_role: str = "assistant", turns_per_part: int = 256
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as training text with a loss mask.

    Returns `conv_id`, `part`, `text` and `loss_spans`, which holds the `start` (zero-based character
    offset) and `length` of the content of each `target_role` turn. To bound row size, each range of
    `turns_per_part` turn numbers forms a separate part. Concatenate parts in order for the full text.

    Null turn numbers sort first, ties are broken by role and text, and duplicate rows are all
    rendered. A null role or text is treated as empty, invalid UTF-8 is replaced with U+FFFD, and
    rows with a null ID form a single conversation. Other columns are ignored.
    """
    normalized = turns.select(
        "conv_id",
        F.floor(F.col("turn") / turns_per_part).alias("part"),
        "turn",
        F.make_valid_utf8(F.coalesce("role", F.lit(""))).alias("role"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    parts = normalized.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )
    expected = F.transform(
        "turns", lambda turn: _turn_struct(turn["role"], turn["text"])
    )

    def render(escaped_turns: Column) -> Column:
        text = F.array_join(F.transform(escaped_turns, _render_turn), "")
        return F.struct(
            let(text, lambda rendered: _validate_round_trip(rendered, expected)).alias(
                "text"
            ),
            _content_spans(escaped_turns, target_role).alias("loss_spans"),
        )

    return with_struct_fields(
        parts, let(F.transform(expected, _escape_turn), render)
    ).drop("turns")


def parse_conversation(text: Column) -> Column:
    """Parse formatted text into an array of (`role`, `text`) structs."""
    labels, contents = (
        F.regexp_extract_all(text, F.lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return F.zip_with(
        labels,
        contents,
        lambda label, content: _turn_struct(_parse_role(label), _unescape(content)),
    )


def extract_masked_texts(text: Column, loss_spans: Column) -> Column:
    """Return an array with the unescaped text of each loss span."""
    return F.transform(
        loss_spans,
        lambda span: _unescape(text.substr(span["start"] + 1, span["length"])),
    )


def _escape_turn(turn: Column) -> Column:
    """Return the turn at the lowest escape level that round-trips."""

    def keep_if_round_trips(candidate: Column) -> Column:
        return F.when(
            parse_conversation(_render_turn(candidate)) == F.array(turn), candidate
        )

    escaped_texts = (
        F.regexp_replace(turn["text"], pattern, r"\\$0") for pattern in _ESCAPE_LEVELS
    )
    candidates = (
        turn,
        *(_turn_struct(turn["role"], content) for content in escaped_texts),
    )
    return F.coalesce(
        *(let(candidate, keep_if_round_trips) for candidate in candidates)
    )


def _validate_round_trip(text: Column, turns: Column) -> Column:
    error_message = F.format_string(
        "Conversation %s does not parse back to its turns.", "conv_id"
    )
    return F.when(parse_conversation(text) == turns, text).otherwise(
        F.raise_error(error_message)
    )


def _content_spans(escaped_turns: Column, role: str) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(_render_header(turn["role"]))
        length = F.length(turn["text"])
        appended = F.concat(
            acc["spans"], F.array(F.struct(start, length)).cast(_SPANS_TYPE)
        )
        spans = F.when(turn["role"] == role, appended).otherwise(acc["spans"])
        return F.struct(
            (start + length + len(_END_OF_TURN)).alias("end"), spans.alias("spans")
        )

    initial = F.struct(
        F.lit(0).alias("end"), F.array().cast(_SPANS_TYPE).alias("spans")
    )
    return F.aggregate(escaped_turns, initial, add_turn)["spans"]


def _render_turn(turn: Column) -> Column:
    return F.concat(_render_header(turn["role"]), turn["text"], F.lit(_END_OF_TURN))


def _render_header(role: Column) -> Column:
    encoded = F.concat(F.lit("="), F.url_encode(role))
    label = F.when(role.isin(*_STANDARD_ROLES), F.initcap(role)).otherwise(encoded)
    return F.concat(F.lit("### "), label, F.lit(": "))


def _parse_role(label: Column) -> Column:
    decoded = F.try_url_decode(F.substr(label, F.lit(2)))
    return F.when(label.startswith("="), decoded).otherwise(F.lower(label))


def _unescape(content: Column) -> Column:
    return F.regexp_replace(content, r"\\([\\/#])", "$1")


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))
