"""Format conversations as training examples: one per reply, with all preceding turns as context.

A turn is serialized as `<|im_start|>role`, a newline, its text, `<|im_end|>` and a newline. In
roles and text, `<|` is escaped as `&lt;|` and `&` as `&amp;`, so content cannot inject turn
delimiters and `parse_turns` round-trips losslessly. Everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"

# Output grows quadratically with conversation length, so long ones are sharded across tasks.
EXAMPLES_PER_TASK = 32


def build_prefix_examples(df: DataFrame, keep_unanswered: bool = False) -> DataFrame:
    """Build one example per assistant turn from rows of `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, the example's `n_turns` and `text`, an `is_last` flag for each conversation's
    final example, and the loss mask: only the reply, at code points [`loss_start`, `loss_end`), is
    trainable. Turns after the last reply are dropped unless `keep_unanswered` is set, which adds an
    example containing the full conversation with an empty mask.

    Turns are sorted by `turn` (nulls last), then by role and text; duplicate rows are kept. A null
    role or text is treated as empty, and rows with a null `conv_id` form one conversation. Nothing
    is truncated, so a conversation must fit in a single string for its last example. Other columns
    are ignored, and empty input produces no rows.
    """
    role, text = (F.coalesce(df[name], F.lit("")) for name in ("role", "text"))
    turn = F.struct(
        df["turn"].isNull(), df["turn"], role.alias("role"), text.alias("text")
    )
    grouped_df = df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )

    def get_prefix_length(turn: Column, index: Column) -> Column:
        is_unanswered_end = F.lit(keep_unanswered) & (
            index + 1 == F.array_size("turns")
        )
        return F.when((turn["role"] == TRAINED_ROLE) | is_unanswered_end, index + 1)

    conv_df = grouped_df.select(
        "conv_id",
        F.transform("turns", _format_turn).alias("written"),
        F.array_compact(F.transform("turns", get_prefix_length)).alias("lengths"),
    ).withColumn("longest", F.array_max("lengths"))

    is_long = F.array_size("lengths") > EXAMPLES_PER_TASK
    shards_df = conv_df.filter(~is_long).unionByName(
        _shard_conversations(conv_df.filter(is_long))
    )
    examples_df = shards_df.withColumn("n_turns", F.explode("lengths")).select(
        "conv_id",
        F.col("n_turns").cast("bigint"),
        F.array_join(F.slice("written", 1, F.col("n_turns")), "").alias("text"),
        (F.col("n_turns") == F.col("longest")).alias("is_last"),
        F.element_at("written", F.col("n_turns")).alias("target"),
    )
    header = f"{TURN_START}{TRAINED_ROLE}\n"
    reply_length = F.length("target") - len(header) - len(TURN_END)
    mask_length = F.when(F.col("target").startswith(header), reply_length).otherwise(0)
    loss_end = F.length("text").cast("bigint") - len(TURN_END)
    mask_columns = {"loss_start": loss_end - mask_length, "loss_end": loss_end}
    return examples_df.withColumns(mask_columns).drop("target")


def parse_turns(text: Column) -> Column:
    """Parse an example's text into an array of structs with `role` and `text` fields."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        header_length = F.length(role) + 1
        body = F.substring(
            turn, header_length + 1, F.length(turn) - header_length - len(TURN_END)
        )
        return F.struct(_unescape(role).alias("role"), _unescape(body).alias("text"))

    parts = F.split(text, rf"\Q{TURN_START}\E")
    return F.transform(F.filter(parts, lambda _, index: index > 0), parse_turn)


def extract_trained_text(examples_df: DataFrame) -> Column:
    """Return the unescaped text covered by each example's loss mask."""
    start = examples_df["loss_start"].cast("int")
    end = examples_df["loss_end"].cast("int")
    return _unescape(F.substring(examples_df["text"], start + 1, end - start))


def audit_examples(examples_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums to verify formatting lost and leaked nothing.

    `n_turns` and `turns_sha256` (hashing role, newline, text and newline) come from the last
    example. `loss_chars` and `loss_sha256` cover all loss spans in order, and `formatted_chars` is
    the total length of all examples.
    """
    parsed_df = examples_df.select(
        "conv_id",
        F.struct("n_turns", extract_trained_text(examples_df).alias("text")).alias(
            "trained"
        ),
        F.length("text").alias("chars"),
        F.when(F.col("is_last"), parse_turns(F.col("text"))).alias("turns"),
    )
    plain_turns = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    summary_df = parsed_df.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("bigint").alias("n_turns"),
        F.max(F.sha2(F.array_join(plain_turns, ""), 256)).alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("trained"))["text"], "").alias(
            "trained"
        ),
        F.sum("chars").alias("formatted_chars"),
    )
    return summary_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _shard_conversations(conv_df: DataFrame) -> DataFrame:
    """Split each conversation's examples into shards, keeping only the turns each shard needs."""
    shard_starts = F.sequence(
        F.lit(1), F.array_size("lengths"), F.lit(EXAMPLES_PER_TASK)
    )
    return (
        conv_df.withColumn("first", F.explode_outer(shard_starts))
        .withColumn("lengths", F.slice("lengths", F.col("first"), EXAMPLES_PER_TASK))
        .withColumn("written", F.slice("written", 1, F.array_max("lengths")))
        .repartition(
            conv_df.sparkSession.sparkContext.defaultParallelism, "conv_id", "first"
        )
        .drop("first")
    )


def _format_turn(turn: Column) -> Column:
    role = _replace(_escape(turn["role"]), "\n", "&#10;")
    return F.concat(
        F.lit(TURN_START), role, F.lit("\n"), _escape(turn["text"]), F.lit(TURN_END)
    )


def _escape(text: Column) -> Column:
    return _replace(_replace(text, "&", "&amp;"), "<|", "&lt;|")


def _unescape(text: Column) -> Column:
    return _replace(_replace(_replace(text, "&#10;", "\n"), "&lt;", "<"), "&amp;", "&")


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
