"""Validate and mask card numbers, as an example of a scalar user-defined function (UDF)."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewheel.functions.custom import record_function
from tidewheel.replay import load

CARD_CHECK_SCHEMA = "card_status string, masked_card string"

_CARD_NUMBER_PATTERN = re.compile("[0-9]{13,19}")
# Maps each digit to its Luhn checksum value in a doubled position.
_LUHN_DOUBLED_DIGITS = str.maketrans("0123456789", "0246813579")


def check_card(card_number: str | None) -> tuple[str, str | None]:
    """Return the validation status and, if well formed, the number masked except its last four digits."""
    if card_number is None:
        return "MISSING", None
    digits = card_number.replace(" ", "").replace("-", "")
    if not _CARD_NUMBER_PATTERN.fullmatch(digits):
        return "MALFORMED", None
    checksum = sum(
        map(int, digits[-1::-2] + digits[-2::-2].translate(_LUHN_DOUBLED_DIGITS))
    )
    return "BAD_CHECKSUM" if checksum % 10 else "VALID", digits[-4:].rjust(
        len(digits), "*"
    )


def check_cards(
    transactions: DataFrame,
    check_fn: Callable[[str | None], tuple] = check_card,
    result_type: str = CARD_CHECK_SCHEMA,
) -> DataFrame:
    """Apply `check_fn` to each card number and return `log_offset` with the result fields."""
    check_result = record_function(check_fn, result_type)("card_number")
    return transactions.select("log_offset", check_result.alias("card")).select(
        "log_offset", "card.*"
    )


def card_check_custom_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and masked form of every card number in a dataset."""
    return check_cards(load(spark, data_dir, "transactions"))
