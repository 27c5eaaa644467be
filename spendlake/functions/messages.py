"""Column expressions for the message history resent with every request in a conversation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MESSAGES = "proxy_server_request.messages"
USER_ROLE = "user"


def message_roles() -> Column:
    """Return a record's message roles. Parquet column pruning skips the much larger contents."""
    return F.col(f"{MESSAGES}.role")


def message_count(roles: Column) -> Column:
    """Return the number of messages, or 0 if the array is null."""
    return F.coalesce(F.array_size(roles), F.lit(0)).cast("bigint")


def user_message_count(roles: Column) -> Column:
    """Return the number of user messages, or 0 if the array is null."""
    return message_count(roles) - message_count(F.array_remove(roles, USER_ROLE))


def user_messages() -> Column:
    """Return the contents of a record's user messages, oldest first."""
    return F.filter(MESSAGES, lambda message: message["role"] == USER_ROLE)["content"]


def latest_user_message(steps_back: int = 0) -> Column:
    """Return the latest user message, or the one `steps_back` before it; null if there is none."""
    return F.try_element_at(user_messages(), F.lit(-1 - steps_back))


def distinct_words(text: Column) -> Column:
    """Return the distinct lowercased alphanumeric tokens in the full text."""
    words = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.array_distinct(F.transform(words, lambda word: F.lower(word)))


def digest(*values: Column | str) -> Column:
    """Return a SHA-256 hash to replace long, nested or null values in shuffles and comparisons."""
    fields = [F.struct(value).alias(str(index)) for index, value in enumerate(values)]
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))
