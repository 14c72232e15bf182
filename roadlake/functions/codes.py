"""Reference codes for the accident files, departments and risk categories."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlake.functions.cells import integer, null_if_empty

# Default year of the accident files loaded into the lake.
DEFAULT_YEAR = 2023

# Vehicle categories (catv) for mopeds, scooters and motorcycles.
TWO_WHEELER_CODES = (2, 30, 31, 32, 33, 34)

# Road user categories (catu): driver, passenger or pedestrian.
AT_THE_CONTROLS, PASSENGER, PEDESTRIAN = 1, 2, 3

# Injury severity codes (grav).
KILLED, IN_HOSPITAL = 2, 3

# Risk category labels, and the per-department accident count thresholds for red and orange.
RED = "Red Zone (Dangerous)"
ORANGE = "Orange Zone"
GREEN = "Green Zone (Safe)"
RED_ABOVE, ORANGE_ABOVE = 1000, 600


def parse_vehicle_category(catv: Column) -> Column:
    """Parse the category as an integer, so ``02``, ``2`` and `` 2`` compare equal."""
    return integer(F.trim(catv))


def is_two_wheeler(
    category: Column, codes: Sequence[int] = TWO_WHEELER_CODES
) -> Column:
    """Check whether a numeric vehicle category is a motorized two-wheeler."""
    return category.isin(*codes)


def is_serious(grav: Column) -> Column:
    """Check whether a person was killed or hospitalized."""
    return grav.isin(KILLED, IN_HOSPITAL)


def is_known_injury(grav: Column) -> Column:
    """Check whether an injury severity code is valid, including the code for uninjured."""
    return grav.between(1, 4)


def is_known_weather(atm: Column) -> Column:
    """Check whether a weather code is valid; values such as -1 and 99 are not."""
    return atm.between(1, 9)


def is_known_lighting(lum: Column) -> Column:
    """Check whether a lighting code is valid."""
    return lum.between(1, 5)


def is_night(lum: Column) -> Column:
    """Check whether a lighting code indicates night, with or without street lights."""
    return lum.between(3, 5)


def normalize_road_name(voie: Column) -> Column:
    """Trim and uppercase a road number; null if blank."""
    return null_if_empty(F.upper(F.trim(voie)))


def risk_category(
    accidents: Column, red_above: int = RED_ABOVE, orange_above: int = ORANGE_ABOVE
) -> Column:
    """Map a department's accident count to its risk category."""
    return (
        F.when(accidents > red_above, RED)
        .when(accidents > orange_above, ORANGE)
        .otherwise(GREEN)
    )


def postal_department(cp: Column) -> Column:
    """Return the first two characters of a postal code, or null if it is too short."""
    return F.when(F.length(cp) >= 2, F.substring(cp, 1, 2))


def normalize_department_code(dep: Column) -> Column:
    """Trim, uppercase and zero-pad a department code (``1`` becomes ``01``); null if blank."""
    code = null_if_empty(F.upper(F.trim(dep)))
    return F.when(code.rlike(r"\A[0-9]\z"), F.lpad(code, 2, "0")).otherwise(code)


def pad_postal_code(cp: Column) -> Column:
    """Restore the leading zero of a four-character postal code."""
    return F.when(F.length(cp) == 4, F.lpad(cp, 5, "0")).otherwise(cp)


def accident_zone(dep: Column) -> Column:
    """Convert an accident's department code to a join key that matches ``postal_zone``."""
    code = normalize_department_code(dep)
    return F.when(code.isin("2A", "2B"), "20").otherwise(code)


def postal_zone(cp: Column) -> Column:
    """Return the zone prefix of the zero-padded postal code: two digits, or three if overseas."""
    code = pad_postal_code(cp)
    return F.left(code, F.when(code.startswith("97"), 3).otherwise(2))
