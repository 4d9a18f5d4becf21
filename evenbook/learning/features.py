"""Comparison features for entry pairs. Ids are never used, and null features default to 0."""

from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbook.functions import cards
from evenbook.functions.times import MICROS_PER_HOUR, epoch_micros

DETAILS = ("recorded_at", "description")

_ACCENTED = "ÁÀÂÄÃÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÑÇ"
_PLAIN = "AAAAAEEEEIIIIOOOOOUUUUNC"
_AMOUNT_DIFF = "abs(right.amount - left.amount)"
_AMOUNT_RATIO = "try_divide(double(right.amount), double(left.amount))"
_LAG_HOURS = f"(right.moment - left.moment) / {MICROS_PER_HOUR}"

# SQL expressions over the ``left`` and ``right`` structs, which hold the per-entry features.
PAIR_FEATURES = {
    "same_card": "left.card = right.card AND left.card <> ''",
    "reformatted_card": "left.card <> right.card AND left.digits = right.digits",
    "masked_card": """left.card <> right.card AND left.ends = right.ends
        AND (contains(left.card, '*') OR contains(right.card, '*'))""",
    "alternative_card": """left.card <> right.card
        AND (nullif(left.card, '') IN (right.reissued, right.guarantor)
             OR nullif(right.card, '') IN (left.reissued, left.guarantor))""",
    "mistyped_card": "levenshtein(left.digits, right.digits, 2) > 0",
    "missing_card": "left.digits IS NULL OR right.digits IS NULL",
    "same_amount": "left.amount = right.amount",
    "negated_amount": "left.amount = -right.amount AND left.amount <> 0",
    "shifted_amount": """left.amount <> 0
        AND (right.amount = 100 * left.amount OR left.amount = 100 * right.amount)""",
    "rounded_amount": f"{_AMOUNT_DIFF} BETWEEN 0.01 AND 1",
    "amount_with_fee": f"{_AMOUNT_DIFF} > 1 AND {_AMOUNT_RATIO} BETWEEN 1 AND 1.03",
    "missing_amount": "left.amount IS NULL OR right.amount IS NULL",
    "part_of_amount": f"{_AMOUNT_DIFF} > 1 AND {_AMOUNT_RATIO} BETWEEN 0 AND 1",
    "relative_gap": f"least(coalesce(abs({_AMOUNT_RATIO} - 1), 1), 1)",
    "even_amount": "left.amount % 10000 = 0 AND left.amount = right.amount",
    "same_date": "left.business_date = right.business_date",
    "right_dated_earlier": "right.business_date < left.business_date",
    "hours_later": f"ln(1 + greatest({_LAG_HOURS}, 0))",
    "hours_earlier": f"ln(1 - least({_LAG_HOURS}, 0))",
    # One source system truncates descriptions, so match on prefix in either direction.
    "same_merchant": """startswith(left.merchant, right.merchant)
        OR startswith(right.merchant, left.merchant)""",
    "same_town": "startswith(left.town, right.town) OR startswith(right.town, left.town)",
    "missing_merchant": "left.merchant IS NULL OR right.merchant IS NULL",
}


def with_fuzzy_keys(df: DataFrame) -> DataFrame:
    """Add card and amount match keys that tolerate common data quality issues.

    ``digits`` is the normalized card number, ``ends`` is its first six and last four digits (those
    left visible by masking), and ``magnitude`` is the absolute amount rounded to an integer.
    """
    digits = F.nullif(cards.normalize_card("card"), F.lit(""))
    return df.withColumn("digits", digits).selectExpr(
        "*",
        "concat(left(digits, 6), right(digits, 4)) AS ends",
        "bigint(round(abs(amount))) AS magnitude",
    )


def with_entry_features(ledger_entries: DataFrame) -> DataFrame:
    """Precompute the per-entry columns used in pairwise comparisons.

    Adds the fuzzy keys, ``moment``, ``merchant``, ``town`` and ``place``. ``place`` combines the
    Soundex codes of the merchant and town, which tolerate truncation.
    """
    normalized_description = F.translate(F.upper("description"), _ACCENTED, _PLAIN)
    parts = {
        "merchant": F.regexp_extract("plain", r"^[^,*]*", 0),
        "town": F.regexp_extract("plain", r"[,*]\s*(\p{L}*)", 1),
    }
    return (
        with_fuzzy_keys(ledger_entries)
        .withColumns(
            {"plain": normalized_description, "moment": epoch_micros("recorded_at")}
        )
        .withColumns(
            {name: F.nullif(F.trim(part), F.lit("")) for name, part in parts.items()}
        )
        .withColumn("place", F.concat(F.soundex("merchant"), F.soundex("town")))
        .drop("plain", *DETAILS)
    )


def build_feature_vector(features: Mapping[str, str]) -> Column:
    """Assemble named SQL expressions into a Spark ML ``features`` vector column."""
    elements_sql = ", ".join(
        f"coalesce(double({feature}), 0)" for feature in features.values()
    )
    return array_to_vector(F.expr(f"array({elements_sql})")).alias("features")
