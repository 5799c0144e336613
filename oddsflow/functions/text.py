"""String expressions: market labels and line keys.

All of these are native Column expressions (``replace``, ``transform``,
``array_join``), so they stay inside whole-stage code generation and never
cross into Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddsflow.functions.odds import scale_thousandths

HOME_TOKEN = "Team 1"
AWAY_TOKEN = "Team 2"


def template_team_names(label: Column, home: Column, away: Column) -> Column:
    """Replace the home team's name by ``Team 1``, then the away team's by ``Team 2``.

    Literal, case-sensitive and sequential: with home ``Alpha`` and away
    ``Alpha B`` the label ``Alpha B to Score`` becomes ``Team 1 B to Score``.
    Null if any input is null; an empty name changes nothing.  ``replace`` is
    used rather than a regular expression because names hold ``.`` and ``(``.
    """
    return F.replace(F.replace(label, home, F.lit(HOME_TOKEN)), away, F.lit(AWAY_TOKEN))


def bracket_list(items: Column) -> Column:
    """Render an array of strings as ``[a, b]``; null elements print as ``null``."""
    return F.concat(F.lit("["), F.array_join(items, ", ", "null"), F.lit("]"))


def fixture_line_key(option_names: Column) -> Column:
    """Line key of a fixture-shaped market from its option names.

    Removes every ``Over `` and ``Under `` and turns ``,`` into ``.``, keeping
    array order: ``Over 2,5``/``Under 2,5`` gives ``[2.5, 2.5]``, ``Yes``/``No``
    gives ``[Yes, No]``.  A null array gives null.
    """
    cleaned = F.transform(
        option_names,
        lambda name: F.replace(
            F.replace(F.replace(name, F.lit("Over "), F.lit("")), F.lit("Under "), F.lit("")),
            F.lit(","), F.lit(".")))
    return bracket_list(cleaned)


def event_line_key(lines_milli: Column, labels: Column) -> Column:
    """Line key of an event-shaped offer.

    The outcome lines are scaled from thousandths (null and zero dropped); when
    more than one remains they are printed as doubles (``[2.5, 2.5]``,
    ``[10.0, 10.0]``), otherwise the outcome labels are printed (``[1, 2]``).
    """
    lines = scale_thousandths(lines_milli)
    return F.when(F.size(lines) > 1, lines.cast("string")).otherwise(labels.cast("string"))


def event_market_label(templated_criterion: Column, offer_type: Column) -> Column:
    """Criterion and offer type joined by one space; a null part is skipped."""
    return F.concat_ws(" ", templated_criterion, offer_type)


# A bracketed item counts as a decimal number when it matches this pattern.
DECIMAL_ITEM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def line_items(line: Column) -> Column:
    """The items of a bracketed line key, or null when it is not bracketed."""
    inner = F.regexp_extract(line, r"^\[(.*)\]$", 1)
    return F.when(line.rlike(r"^\[.*\]$"), F.split(inner, ", "))


def all_decimal(items: Column) -> Column:
    return F.forall(items, lambda item: item.rlike(DECIMAL_ITEM))


def canonical_decimal(item: Column) -> Column:
    """Shortest text of a decimal: no leading or trailing zeros, no bare point, ``-0`` as ``0``."""
    sign = F.regexp_extract(item, r"^([+-]?)", 1)
    integer = F.regexp_extract(item, r"^[+-]?0*([0-9]*)", 1)
    fraction = F.regexp_extract(item, r"\.([0-9]*?)0*$", 1)
    body = F.concat(
        F.when(integer == "", F.lit("0")).otherwise(integer),
        F.when(fraction == "", F.lit("")).otherwise(F.concat(F.lit("."), fraction)))
    return F.when((sign == "-") & (body != "0"), F.concat(F.lit("-"), body)).otherwise(body)


def numeric_line_key(line: Column) -> Column:
    """Rewrite a line whose items are all decimal numbers in canonical form.

    ``[10, 10]`` and ``[10.0, 10.0]`` both become ``[10, 10]``; ``[-1.50, 1.5]``
    becomes ``[-1.5, 1.5]``.  Any other line is returned unchanged.
    """
    items = line_items(line)
    rewritten = bracket_list(F.transform(items, canonical_decimal))
    return F.when(items.isNotNull() & all_decimal(items), rewritten).otherwise(line)


def first_line_number(line: Column) -> Column:
    """The first item of a line key as a double, when every item is a decimal number."""
    items = line_items(line)
    return F.when(items.isNotNull() & all_decimal(items),
                  F.get(items, 0).cast("double"))
