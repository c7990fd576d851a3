"""Column expressions that turn raw collected text into typed values.

Everything here is a plain ``pyspark.sql.Column`` built from JVM-side
functions, so it stays inside whole-stage code generation and never calls
back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number after trimming and removing thousands separators:
# optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# Eight digits of a yyyyMMdd day.
DAY_DIGITS_PATTERN = r"^\d{8}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_number_text(text: Column | str) -> Column:
    """Trim spaces and delete thousands separators; the text a number is read from."""
    return F.replace(F.trim(_col(text)), F.lit(","), F.lit(""))


def parse_number(text: Column | str) -> Column:
    """Read collected number text as a double.

    Spaces around the text and thousands separators are ignored. Empty text,
    ``NaN`` in any case, ``n/a``, a Unicode minus or anything else that is not
    a plain decimal number becomes null, so bad text never fails a job.
    """
    cleaned = clean_number_text(text)
    return F.when(cleaned.rlike(DECIMAL_PATTERN), cleaned.try_cast("double"))


def is_unparsable(text: Column | str) -> Column:
    """True for value text that is present but cannot be read as a number.

    Null, empty (after trimming) and ``NaN`` in any case are ordinary missing
    values, not errors.
    """
    trimmed = F.trim(_col(text))
    return (
        trimmed.isNotNull()
        & (trimmed != "")
        & (F.lower(trimmed) != "nan")
        & parse_number(text).isNull()
    )


def nan_to_null(value: Column | str) -> Column:
    """Map a floating-point NaN to SQL null, leaving other values unchanged."""
    v = _col(value)
    return F.when(~F.isnan(v), v)


def parse_day(text: Column | str) -> Column:
    """Read ``yyyyMMdd`` text as a date; null unless it names a real calendar day."""
    t = _col(text)
    iso = F.concat(F.substring(t, 1, 4), F.lit("-"), F.substring(t, 5, 2), F.lit("-"), F.substring(t, 7, 2))
    return F.when(t.rlike(DAY_DIGITS_PATTERN), iso.try_cast("date"))


def day_of_key(ticker_date: Column | str) -> Column:
    """The date in an observation key ``<ticker>_YYYYMMDD`` (its last 8 characters)."""
    t = _col(ticker_date)
    return parse_day(F.substring(t, -8, 8))


def ticker_of_key(ticker_date: Column | str) -> Column:
    """The ticker part of an observation key: the text before its last ``_``."""
    t = _col(ticker_date)
    return F.regexp_extract(t, r"^(.*)_[^_]*$", 1)


def observation_key(ticker: Column | str, day: Column | str) -> Column:
    """Build the ``<ticker>_YYYYMMDD`` key used in legacy observation files."""
    return F.concat(_col(ticker), F.lit("_"), F.date_format(_col(day), "yyyyMMdd"))


def ticker_of_path(path: Column | str) -> Column:
    """The ticker folder of a stored file path: the text before the first ``/``."""
    return F.substring_index(_col(path), "/", 1)


def file_name_of_path(path: Column | str) -> Column:
    """The file name of a path: the text after the last ``/``."""
    return F.substring_index(_col(path), "/", -1)


def month_of_path(path: Column | str) -> Column:
    """The ``yyyyMM`` month written just before ``.csv`` in a ticker-month file name."""
    p = _col(path)
    m = F.substring(p, -10, 6)
    return F.when(p.endswith(".csv") & m.rlike(r"^\d{6}$"), m)


def month_of_day(day: Column | str) -> Column:
    """The ``yyyyMM`` month of a date."""
    return F.date_format(_col(day), "yyyyMM")


MAX_SUFFIX = "_Max"


def target_field_of(model: Column | str) -> Column:
    """A model's target field: its name without a trailing, case-sensitive ``_Max``."""
    return F.regexp_replace(_col(model), MAX_SUFFIX + "$", "")


def bound_of(model: Column | str) -> Column:
    """``'max'`` when a model reads the second filter value (name ends ``_Max``), else ``'min'``."""
    return F.when(_col(model).endswith(MAX_SUFFIX), F.lit("max")).otherwise(F.lit("min"))


# ASCII punctuation except the backslash, deleted by the legacy file-name rule.
ARTIFACT_PUNCTUATION = r"""[!"#$%&'()*+,\-./:;<=>?@\[\]^_`{|}~]"""


def artifact_name(*parts: Column | str) -> Column:
    """Legacy artifact name: concatenate the parts, then delete ASCII punctuation
    except the backslash. Spaces and non-ASCII characters stay."""
    return F.regexp_replace(F.concat(*[_col(p) for p in parts]), ARTIFACT_PUNCTUATION, "")


def signed_root(r2: Column | str) -> Column:
    """``sign(r2) * sqrt(|r2|)``, the score stored in result files."""
    v = _col(r2)
    return F.signum(v) * F.sqrt(F.abs(v))


def in_open_unit_interval(score: Column | str) -> Column:
    """True when ``0 < score < 1``; null and NaN are not admitted."""
    s = _col(score)
    return F.coalesce(~F.isnan(s) & (s > 0) & (s < 1), F.lit(False))
