"""Column expressions for document text, words and keys."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY_SCHEMA = "doc struct<doc_id long, version int>"


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Build a join key that sorts by id and distinguishes documents with null or duplicate ids."""
    return F.struct(doc_id(), F.hash(text_or_empty()).alias("version")).alias("doc")


def row_as_struct() -> Column:
    """Pack all columns into a struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, using the much faster ``lower`` when the text is all ASCII."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def digest(text: Column) -> Column:
    """Return the 128-bit MD5 digest of the text as binary."""
    return F.unhex(F.md5(text))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` and its nested functions reference it."""
    return F.transform(F.array(value), body)[0]
