"""The campaign's business rules as Spark column expressions.

All comparisons are exact, as in the audit the library reproduces: status and letter texts are
matched as stored (case and spaces matter) and money is compared to the cent. Cleaning is a
separate, explicit step (`offerwatch.functions.text`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decision status codes: approved and declined.
APPROVED = "AP"
DECLINED = "DL"
KNOWN_STATUSES: tuple[str, ...] = (APPROVED, DECLINED)

# Letter codes: AE approval / RE rejection letters; suffix 001 is the English version and
# 002 the French version.
LETTER_CODES: tuple[str, ...] = ("AE001", "AE002", "RE001", "RE002")
APPROVAL_PREFIX = "AE"
REJECTION_PREFIX = "RE"
LANGUAGES: tuple[str, ...] = ("English", "French")

# The language check is a deny-list of language and letter-code pairs that contradict each
# other: a French customer with an English letter, or an English customer with a French one.
# Any other pair, including unknown or NULL values, counts as correct.
WRONG_LANGUAGE_PAIRS: Mapping[str, Sequence[str]] = {
    "French": ("AE001", "RE001"),
    "English": ("AE002", "RE002"),
}


def expected_limit(credit_limit: Column, offer_amount: Column) -> Column:
    """Limit the customer should have after an approval: old limit plus the offered increase."""
    return credit_limit + offer_amount


def limit_gap(credit_limit: Column, offer_amount: Column, credit_limit_after: Column) -> Column:
    """Expected minus applied limit; positive when the customer got too little."""
    return credit_limit + offer_amount - credit_limit_after


def month_text(day: Column) -> Column:
    """'yyyy-MM' text of a date, NULL for NULL."""
    return F.date_format(day, "yyyy-MM")


def month_start(day: Column) -> Column:
    """First day of the date's month; comparing these orders dates by calendar month."""
    return F.trunc(day, "month")


def wrong_language(
    language: Column,
    letter_code: Column,
    pairs: Mapping[str, Sequence[str]] = WRONG_LANGUAGE_PAIRS,
) -> Column:
    """True on a deny-listed language and code pair; NULL or false otherwise."""
    cond = None
    for lang, codes in pairs.items():
        term = (language == F.lit(lang)) & letter_code.isin(*codes)
        cond = term if cond is None else cond | term
    return cond


def mismatch_flag(status: Column, gap: Column, approved: str = APPROVED) -> Column:
    """'1' when an approval's applied limit differs from the expected one, else '0'.

    A missing change record leaves the gap NULL, so the account is not flagged.
    """
    return F.when((status == F.lit(approved)) & (gap != 0), F.lit("1")).otherwise(F.lit("0"))


def missing_letter_flag(status: Column, decided_on: Column, triggered_on: Column) -> Column:
    """'0' only for a decided row whose letter was triggered on or after the decision day.

    Everything else is '1': no decision, no letter, an undated decision or an early letter.
    The branch order matters; a NULL test falls through to '1'.
    """
    ok = status.isNotNull() & triggered_on.isNotNull() & (F.datediff(decided_on, triggered_on) <= 0)
    return F.when(ok, F.lit("0")).otherwise(F.lit("1"))


def wrong_letter_flag(language: Column, letter_code: Column) -> Column:
    """'1' on a deny-listed language and code pair, else '0'."""
    return F.when(wrong_language(language, letter_code), F.lit("1")).otherwise(F.lit("0"))


def raised(flag: Column) -> Column:
    """True when a string flag is '1'; NULL and '0' are not raised."""
    return F.coalesce(flag == F.lit("1"), F.lit(False))
