"""Free-text ratings and critic scores to numbers.

A rating is the first run of ASCII digits, with a directly following '.' and
digits; signs, denominators and words are ignored ("8/10" reads 8, "-3" reads 3,
".5" reads 5). Full-width digits are not ASCII and give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_ws

FIRST_NUMBER = "([0-9]+(\\.[0-9]+)?)"

# The whole score is x or x/5, x being digits with an optional fraction.
WHOLE_SCORE = "\\A([0-9]+(\\.[0-9]+)?)(/5)?\\z"

# The text up to and including the first number.
UP_TO_FIRST_NUMBER = "\\A[^0-9]*[0-9]+(\\.[0-9]+)?"

# A stated scale: '/' or 'out of', optional spaces, then a number.
STATED_SCALE = "(?:/|out of)\\s*([0-9]+(?:\\.[0-9]+)?)"


def first_number_text(c: Column) -> Column:
    """First unsigned number of the text, or NULL."""
    return F.nullif(F.regexp_extract(c, FIRST_NUMBER, 1), F.lit(""))


def clean_rating(c: Column) -> Column:
    """Raw rating text to a double (NULL when there is no number)."""
    return first_number_text(c).try_cast("double")


def critic_score_text(c: Column) -> Column:
    """Critic score normalised to 'number/5'; letter grades and NULL give NULL."""
    return F.concat(first_number_text(c), F.lit("/5"))


def critic_score_float(c: Column) -> Column:
    """Score that is wholly x or x/5 (after trimming) as a double, else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(WHOLE_SCORE), F.regexp_extract(t, WHOLE_SCORE, 1).try_cast("double"))


def scale_mismatch(c: Column) -> Column:
    """True when, after the first number, the text states a scale other than 5
    ('8/10', 'Rating: 4 out of 10'); false otherwise (NULL text included)."""
    rest = F.regexp_replace(c, UP_TO_FIRST_NUMBER, "")
    scales = F.regexp_extract_all(rest, F.lit(STATED_SCALE), 1)
    return F.coalesce(F.exists(scales, lambda x: x.try_cast("double") != F.lit(5.0)), F.lit(False))


# A score written as a spreadsheet date: day number, '-', English month abbreviation.
DAY_MONTH = "\\A([0-9]+)-([A-Za-z]{3})\\z"
FRACTION = "\\A([0-9]+(?:\\.[0-9]+)?)\\s*/\\s*([0-9]+(?:\\.[0-9]+)?)\\z"


def critic_score_rescaled(c: Column) -> Column:
    """Critic score on a 0-5 scale: x/y as x / y * 5; a spreadsheet date 'D-Mon'
    (a mangled 'M/D') as month / D * 5; a bare number as is; anything else NULL."""
    from .months import MONTH_ABBREVIATIONS
    t = strip_ws(c)
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    month = F.nullif(F.array_position(names, F.lower(F.regexp_extract(t, DAY_MONTH, 2))), F.lit(0))
    frac = F.try_divide(F.regexp_extract(t, FRACTION, 1).try_cast("double"),
                        F.regexp_extract(t, FRACTION, 2).try_cast("double")) * F.lit(5.0)
    date = F.try_divide(month.cast("double"), F.regexp_extract(t, DAY_MONTH, 1).try_cast("double")) * F.lit(5.0)
    return (F.when(t.rlike(FRACTION), frac)
             .when(t.rlike(DAY_MONTH), date)
             .when(t.rlike("\\A[0-9]+(\\.[0-9]+)?\\z"), t.try_cast("double")))
