"""Parse raw JSON lines from the third ledger's extract files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbook.functions.money import AMOUNT_TYPE
from evenbook.functions.names import quote
from evenbook.sources.ledgers import EXACT_KEY, STANDARD_LEDGERS, THIRD, LedgerSpec

FEED_TABLE = "third_feed"
FEED_SCHEMA = "line_id bigint, file_name string, body string"
OK, BLANK = "ok", "blank"

_CORRUPT_RECORD_COLUMN = "_unreadable"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)({_NUMBER_PATTERN})'


def parse_lines(
    lines_df: DataFrame, spec: LedgerSpec = STANDARD_LEDGERS[THIRD]
) -> DataFrame:
    """Parse each line, adding a ``status`` and, for ``ok`` lines, the id, card, date and amount.

    Invalid lines get the first matching status: ``blank``, ``malformed`` (not exactly one JSON
    object), ``bad_id``, ``bad_date`` or ``bad_amount``. Only the id is required. Invalid input
    never fails the job.
    """
    field_names = (spec.id, spec.card, spec.business_date, spec.amount)
    schema = ", ".join(
        f"{quote(name)} string" for name in (*field_names, _CORRUPT_RECORD_COLUMN)
    )
    body = F.col("body")
    tag = F.col("_tag")
    record = F.col("_record")
    # Quote numbers so Spark does not parse them as doubles. To distinguish them from real strings,
    # prefix them with the line's own hash, which no string in the line can contain.
    tagged_body = F.regexp_replace(
        body, _NEXT_NUMBER_PATTERN, F.concat(F.lit('$1"'), tag, F.lit('$2"'))
    )

    def extract_number_text(value: Column) -> Column:
        return F.when(value.startswith(tag), F.split_part(value, tag, F.lit(2)))

    raw_id, raw_card, raw_date, raw_amount = (record[name] for name in field_names)
    untagged_card = F.regexp_replace(
        raw_card, F.concat(F.lit('"'), tag, F.lit('([^"]*)"')), "$1"
    )
    restored_card = F.coalesce(extract_number_text(raw_card), untagged_card)
    is_iso_date = raw_date.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    parsed_cols = {
        "id": extract_number_text(raw_id).try_cast("bigint"),
        "card": F.when(raw_card.contains(tag), restored_card).otherwise(raw_card),
        "business_date": F.when(is_iso_date, raw_date.try_cast("date")),
        "amount": _parse_amount(extract_number_text(raw_amount)),
    }
    status = (
        F.when(F.trim(body) == "", BLANK)
        .when(
            record.isNull()
            | record[_CORRUPT_RECORD_COLUMN].isNotNull()
            | ~_is_single_json_value(body),
            "malformed",
        )
        .when(F.col("id").isNull(), "bad_id")
        .when(raw_date.isNotNull() & F.col("business_date").isNull(), "bad_date")
        .when(raw_amount.isNotNull() & F.col("amount").isNull(), "bad_amount")
        .otherwise(OK)
    )
    validated_cols = [
        F.when(is_valid_line(), F.col(name)).alias(name) for name in parsed_cols
    ]
    # The explode blocks predicate pushdown, which would re-parse the line per field in a filter.
    return (
        lines_df.withColumn("_tag", F.md5(body))
        .withColumn("_record", F.from_json(tagged_body, schema, _STRICT_JSON_OPTIONS))
        .withColumns(parsed_cols)
        .withColumn("status", F.explode(F.array(status)))
        .select(*lines_df.columns, "status", *validated_cols)
    )


def is_valid_line() -> Column:
    """Return a predicate for parsed lines that passed validation."""
    return F.col("status") == OK


def latest_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the id, card, date and amount of the latest valid line for each id."""
    latest = F.max_by(F.struct(*EXACT_KEY), "line_id").alias("latest")
    return (
        parsed_df.filter(is_valid_line())
        .groupBy("id")
        .agg(latest)
        .select("id", "latest.*")
    )


def _parse_amount(number_text: Column) -> Column:
    """Cast numeric text to an amount or null, checking magnitude first to avoid huge exponents."""
    magnitude = F.abs(number_text.try_cast("double"))
    return F.when(magnitude < 0.001, F.lit(0).cast(AMOUNT_TYPE)).when(
        magnitude < 1e17, number_text.try_cast(AMOUNT_TYPE)
    )


def _is_single_json_value(body: Column) -> Column:
    """Check that nothing follows the first JSON value, as ``from_json`` ignores trailing text."""

    def has_array_length(suffix: str, length: int) -> Column:
        return F.json_array_length(
            F.concat(F.lit("["), body, F.lit(suffix))
        ).eqNullSafe(length)

    # An unmatched bracket could close the array early; appending a second element detects this.
    return has_array_length("]", 1) & (~body.contains("]") | has_array_length(",0]", 2))
