"""SQL expressions for checksum validation. Each takes a short string without separators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def luhn(digits: Column) -> Column:
    """Validate a payment card's Luhn checksum: double every second digit from the right, mod 10."""

    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = F.when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        return F.when(position % 2 == 0, digit).otherwise(doubled)

    return _weighted_sum(F.reverse(digits), weight_digit) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Validate an IBAN: rotate left by four characters, map A-Z to 10-35 and check for 1 mod 97."""
    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    values = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    return F.aggregate(values, F.lit(0), update_remainder) == 1


def mod11(digits: Column) -> Column:
    """Validate a health service number's checksum: weights 1, 2, 3, ... from the right, mod 11."""
    return (
        _weighted_sum(F.reverse(digits), lambda digit, position: digit * (position + 1))
        % 11
        == 0
    )


def routing(digits: Column) -> Column:
    """Validate a US bank (ABA) routing number's checksum: repeating weights 3, 7, 1, mod 10."""
    return (
        _weighted_sum(
            digits, lambda digit, position: digit * F.lit([3, 7, 1])[position % 3]
        )
        % 10
        == 0
    )


def _weighted_sum(
    digits: Column, weight_digit: Callable[[Column, Column], Column]
) -> Column:
    terms = F.transform(
        F.split(digits, ""), lambda char, i: weight_digit(F.ascii(char) - ord("0"), i)
    )
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
