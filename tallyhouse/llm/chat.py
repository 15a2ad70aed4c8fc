"""Convert multi-speaker conversations into chat training examples, one per participant.

Uses only native DataFrame expressions, with no Python UDFs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    replace,
    sort_array,
    struct,
    transform,
    url_encode,
    when,
    zip_with,
)

from tallyhouse.operators.joins import (
    join_many_to_many,
    join_lookup,
    with_group_aggregates,
)
from tallyhouse.operators.ranking import number_rows
from tallyhouse.sources.workspace import materialize

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

_TURN_FIELDS = ("turn", "speaker", "content")


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: `opening`, role, `naming` + name (users only), `body`, content, `closing`."""

    opening: str = "<|im_start|>"
    naming: str = " name="
    body: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"


def render_per_participant(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 512,
    conversation: str = "conv_id",
    order: str = "turn",
    speaker: str = "role",
    text: str = "text",
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    Other participants become named users. Returns the conversation key, `part`, `perspective` (the
    participant), `messages` (each with `role`, `name`, `content` and `train`), the rendered `text`,
    and `loss_spans`. Each span gives the `start` and exclusive `end`, in code points, of an
    assistant message's content and closing marker. To prevent message injection in `text`, markers
    within content are escaped with a backslash after their first character, and names containing
    whitespace or any of `<>|%+` are URL-encoded.

    The `system` speaker keeps that role. A null speaker becomes a user named `unknown`. Neither
    counts as a participant, so a conversation with only these speakers produces no examples. Null
    text is treated as empty, and text is never truncated. Turns are sorted by `order`, nulls first,
    with ties broken by speaker and text. They are deduplicated unless their order is null. Turns
    with a null key form one conversation. Other columns are ignored, and empty input gives no rows.

    Conversations longer than `max_turns` continue in parts 1, 2, ... to bound the row size. Every
    participant gets every part, and joining the parts with the separator reconstructs the full
    conversation from that perspective.
    """
    if max_turns < 1:
        raise ValueError(f"a part needs at least one turn, not {max_turns}")
    normalized_df = turns_df.select(
        # Wrap the key in a struct to make joins on it null-safe.
        struct(col(conversation).alias("key")).alias("talk"),
        col(order).alias("turn"),
        col(speaker).cast("string").alias("speaker"),
        coalesce(col(text).cast("string"), lit("")).alias("content"),
    )
    perspectives_df = (
        _explode_perspectives(normalized_df, max_turns)
        .withColumn("messages", transform("turns", _as_message))
        .withColumn(
            "rendered",
            transform("messages", lambda message: _render(message, template)),
        )
    )
    return perspectives_df.select(
        col("talk.key").alias(conversation),
        "part",
        "perspective",
        "messages",
        array_join("rendered", template.separator).alias("text"),
        _compute_loss_spans(template).alias("loss_spans"),
    )


def _explode_perspectives(df: DataFrame, max_turns: int) -> DataFrame:
    """Collect `turns` by `talk` and `part`, with a row per `perspective` in the conversation."""
    long_keys_df = materialize(
        df.groupBy("talk").count().where(col("count") > max_turns)
    )
    are_all_short = long_keys_df.isEmpty()
    short_df = (
        df if are_all_short else join_lookup(df, long_keys_df, ["talk"], "left_anti")
    )
    speakers = F.filter(array_distinct("turns.speaker"), lambda name: name != SYSTEM)
    short_result_df = _group_turns_by_part(short_df, "0L").withColumn(
        "perspective", explode(speakers)
    )
    if are_all_short:
        return short_result_df

    # Use distributed row numbering for long conversations; a window would put each in one task.
    long_df = join_lookup(df, long_keys_df, ["talk"], "left_semi")
    deduped_df = (
        long_df.where("turn IS NOT NULL")
        .distinct()
        .union(long_df.where("turn IS NULL"))
    )
    numbered_df = number_rows(deduped_df, ["talk", *_TURN_FIELDS])
    with_offset_df = with_group_aggregates(
        numbered_df, ["talk"], F.min("row_no").alias("first")
    )
    parts_df = materialize(
        _group_turns_by_part(with_offset_df, f"(row_no - first) DIV {max_turns}")
    )
    participants_df = (
        numbered_df.where(col("speaker") != SYSTEM).select("talk", "speaker").distinct()
    )
    perspectives_df = materialize(
        participants_df.withColumnRenamed("speaker", "perspective")
    )
    return short_result_df.unionByName(
        join_many_to_many(parts_df, perspectives_df, ["talk"], "inner")
    )


def _group_turns_by_part(df: DataFrame, part_sql: str) -> DataFrame:
    turn = struct(*_TURN_FIELDS)
    has_order = isnotnull("turn")
    unordered = collect_list(when(~has_order, turn))
    turns = concat(unordered, collect_set(when(has_order, turn)))
    return df.groupBy("talk", expr(part_sql).alias("part")).agg(
        sort_array(turns).alias("turns")
    )


def _as_message(turn: Column) -> Column:
    is_assistant = turn.speaker.eqNullSafe(col("perspective"))
    is_system = turn.speaker == SYSTEM
    role = when(is_assistant, "assistant").when(is_system, SYSTEM).otherwise("user")
    return struct(
        role.alias("role"),
        when(role == "user", coalesce(turn.speaker, lit(UNKNOWN_SPEAKER))).alias(
            "name"
        ),
        turn.content.alias("content"),
        is_assistant.alias("train"),
    )


def _render(message: Column, template: ChatTemplate) -> Column:
    name = message["name"]
    safe_name = when(name.rlike(r"[\s<>|%+]"), url_encode(name)).otherwise(name)
    name_attribute = concat(lit(template.naming), safe_name)
    opening, body, closing = map(
        lit, (template.opening, template.body, template.closing)
    )
    content = _content(message, template)
    return concat_ws("", opening, message.role, name_attribute, body, content, closing)


def _content(message: Column, template: ChatTemplate) -> Column:
    content = message.content
    for marker in (template.opening, template.closing):
        if len(marker) > 1:
            content = replace(content, lit(marker), lit(f"{marker[0]}\\{marker[1:]}"))
    return content


def _compute_loss_spans(template: ChatTemplate) -> Column:
    def compute_lengths(message: Column, rendered: Column) -> Column:
        length_with_closing = length(_content(message, template)) + len(
            template.closing
        )
        loss_length = when(message.train, length_with_closing)
        return struct(length(rendered).alias("length"), loss_length.alias("trained"))

    def accumulate_spans(acc: Column, lengths: Column) -> Column:
        end = acc.position + lengths.length
        span = struct((end - lengths.trained).alias("start"), end.alias("end"))
        spans = when(isnull(lengths.trained), acc.spans).otherwise(
            array_append(acc.spans, span)
        )
        return struct(
            (end + len(template.separator)).alias("position"), spans.alias("spans")
        )

    initial = struct(
        lit(0).cast("bigint").alias("position"),
        array().cast("array<struct<start: bigint, end: bigint>>").alias("spans"),
    )
    return aggregate(
        zip_with("messages", "rendered", compute_lengths), initial, accumulate_spans
    ).spans
