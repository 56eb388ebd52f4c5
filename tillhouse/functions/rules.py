"""The chain's business rules for seating capacity, pricing and trading hours."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    regexp_substr,
    shiftright,
    try_divide,
    when,
)

from tillhouse.functions.money import CENTS_SCALE, exact_sum, round_to_cents

# Establishment types and the seat count thresholds between them.
COFFEE_STAND = "Coffee Stand / To Go"
CO_WORKING = "Co-working Friendly"
LARGE_CAFE = "Large Cafe"
STANDARD_CAFE = "Standard Cafe"
COFFEE_STAND_SEAT_THRESHOLD = 10
LARGE_CAFE_SEAT_THRESHOLD = 40

# Upper bound assigned to an open-ended seat band such as "50+".
OPEN_BAND_SEATS = 50

# Price categories and the inclusive price range of the standard category.
BUDGET = "Budget"
STANDARD = "Standard"
PREMIUM = "Premium"
STANDARD_PRICE_RANGE = (10, 20)

# Periods of the trading day as (label, start hour, end hour), both bounds inclusive.
DAY_PERIODS = (
    ("Manhã", 6, 11),
    ("Almoço", 12, 14),
    ("Tarde", 15, 18),
    ("Noite", 19, 23),
)
OUT_OF_HOURS = "Fora do horário"


def normalize_seat_band(
    seats: Column, open_band_seats: int = OPEN_BAND_SEATS
) -> Column:
    """Normalize a seat band: `0 - 10` becomes `0-10`, and `50+` becomes `50-50`."""
    normalized = regexp_replace(seats, r"\s*-\s*", "-")
    return regexp_replace(normalized, r"\+\z", f"-{open_band_seats}")


def fewest_seats(band: Column) -> Column:
    """Parse the lower bound of a seat band; null if it is missing or overflows a 32-bit integer."""
    return regexp_substr(band, lit(r"^\d+")).try_cast("int")


def parse_max_seats(band: Column) -> Column:
    """Parse the upper bound after a seat band's last hyphen, falling back to the lower bound."""
    upper_bound = regexp_substr(band, lit(r"(?<=-)\d+\z"))
    return coalesce(upper_bound, fewest_seats(band).cast("string")).try_cast("int")


def seat_band_midpoint(min_seats: Column, max_seats: Column) -> Column:
    """Return the midpoint of a seat band, rounded down: 9 to 10 seats gives 9."""
    return shiftright(min_seats.cast("long") + max_seats, 1).cast("int")


def establishment_type(
    seats: Column,
    has_wifi: Column,
    has_sockets: Column,
    coffee_stand_threshold: int = COFFEE_STAND_SEAT_THRESHOLD,
    large_cafe_threshold: int = LARGE_CAFE_SEAT_THRESHOLD,
) -> Column:
    """Classify a cafe by seats and amenities. Null seats give a standard cafe; a null amenity counts as absent."""
    large_cafe_type = when(has_wifi & has_sockets, CO_WORKING).otherwise(LARGE_CAFE)
    return (
        when(seats > large_cafe_threshold, large_cafe_type)
        .when(seats < coffee_stand_threshold, COFFEE_STAND)
        .otherwise(STANDARD_CAFE)
    )


def gross_margin(price: Column, cost: Column) -> Column:
    return round_to_cents(price - cost)


def margin_percentage(price: Column, cost: Column) -> Column:
    """Return the margin as a percentage of the price, rounded to two decimals; null if the price is 0."""
    return F.round(try_divide(price - cost, price) * 100, 2)


def price_category(
    price: Column, standard_range: tuple[float, float] = STANDARD_PRICE_RANGE
) -> Column:
    """Classify a price as budget, standard or premium. A null price is classified as premium."""
    min_price, max_price = standard_range
    return (
        when(price < min_price, BUDGET)
        .when(price <= max_price, STANDARD)
        .otherwise(PREMIUM)
    )


def day_period(
    hour: Column, periods: Sequence[tuple[str, int, int]] = DAY_PERIODS
) -> Column:
    """Map an hour to its trading period. Null hours and hours outside every period are out of hours."""
    candidates = [
        when(hour.between(start_hour, end_hour), label)
        for label, start_hour, end_hour in periods
    ]
    return coalesce(*candidates, lit(OUT_OF_HOURS))


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Return quantity times unit price, rounded to cents; null if either input is null."""
    return round_to_cents(quantity * unit_price)


def sum_of_line_totals(quantity: Column, unit_price: Column) -> Column:
    """Return an aggregate expression for the exact sum of `line_total`, treating nulls as 0."""
    return exact_sum(quantity * unit_price, CENTS_SCALE)
