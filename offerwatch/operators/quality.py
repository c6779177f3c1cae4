"""Feed quality: how dirty each feed is, which codes the exact checks miss, and cleaning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerwatch.functions.rules import KNOWN_STATUSES, LANGUAGES, LETTER_CODES
from offerwatch.functions.text import clean_code, clean_name
from offerwatch.operators.keys import KEY, accounts
from offerwatch.sources.schemas import KEY_COLUMNS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def short_value(df: DataFrame, column: str) -> Column:
    """`column`, long texts replaced by their SHA-256, to tell values apart without moving them."""
    value = F.col(column)
    if df.schema[column].dataType != T.StringType():
        return value
    return F.when(F.length(value) < 64, value).otherwise(F.sha2(value, 256))


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """Per column of `df`: table rows, NULLs and distinct non-NULL values.

    Each column is read and grouped alone, so a task holds the values of one column at a time, and
    a column of few values shrinks to those before the shuffle.
    """
    value, n = F.col("value"), F.col("n")

    def total(counts: Column) -> Column:
        return F.coalesce(F.sum(counts), F.lit(0))

    return _union(
        [
            df.groupBy(short_value(df, c).alias("value")).agg(F.count("*").alias("n")).agg(
                F.lit(name).alias("table_name"),
                F.lit(c).alias("column_name"),
                total(n).alias("rows"),
                total(F.when(value.isNull(), n)).alias("nulls"),
                F.count(value).alias("distinct_values"),
            )
            for c in df.columns
        ]
    )


def table_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and distinct values per column of every feed."""
    return _union([column_profile(name, df) for name, df in tables.items()])


def orphan_records(base: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed: rows and distinct accounts whose key is not a base account.

    Each feed is first counted per key (partial aggregation absorbs hot keys), so the anti
    join against base accounts sees one row per key.
    """
    known = accounts(base)
    out = []
    for name, df in feeds.items():
        key = KEY_COLUMNS[name]
        per_key = (
            df.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias(KEY))
            .agg(F.count("*").alias("n"))
        )
        out.append(
            per_key.join(known, KEY, "left_anti").agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_rows"),
                F.count("*").alias("orphan_accounts"),
            )
        )
    return _union(out)


def nonstandard_code_values(decision: DataFrame, letter: DataFrame) -> DataFrame:
    """Stored code texts outside the exact values the checks recognise, with their row counts."""

    def outside(df: DataFrame, column: str, allowed: tuple[str, ...]) -> DataFrame:
        c = F.col(column)
        return (
            df.where(c.isNull() | ~c.isin(*allowed))
            .groupBy(c.alias("value"))
            .agg(F.count("*").alias("rows"))
            .select(F.lit(column).alias("column_name"), "value", "rows")
        )

    return _union(
        [
            outside(decision, "decision_status", KNOWN_STATUSES),
            outside(letter, "letter_code", LETTER_CODES),
            outside(letter, "language", LANGUAGES),
        ]
    )


def clean_decisions(decision: DataFrame) -> DataFrame:
    """Decisions with status trimmed and upper-cased; row for row, nothing else changed."""
    return decision.withColumn("decision_status", clean_code(F.col("decision_status")))


def clean_letters(letter: DataFrame) -> DataFrame:
    """Letters with code trimmed and upper-cased and language trimmed, NFC and capitalised.

    Names are not translated ('Français' stays 'Français'); unknown codes stay unknown.
    """
    return letter.withColumn("letter_code", clean_code(F.col("letter_code"))).withColumn(
        "language", clean_name(F.col("language"))
    )


def _profile_sql(table: str, columns: list[str]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
        f"count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values FROM {table}"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


def _quality_sql() -> str:
    from offerwatch.sources.schemas import SCHEMAS, TABLE_NAMES

    return "\nUNION ALL\n".join(
        _profile_sql(name, [f.name for f in SCHEMAS[name].fields]) for name in TABLE_NAMES
    )


TABLE_QUALITY_REPORT_SQL = _quality_sql()

ORPHAN_RECORDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*) AS orphan_rows, count(DISTINCT {k}) AS orphan_accounts
FROM {t} WHERE {k} IS NOT NULL
  AND {k} NOT IN (SELECT acct_num FROM base WHERE acct_num IS NOT NULL)"""
    for t, k in (
        ("call_record", "acct_num"),
        ("decision", "acct_decision_id"),
        ("change_record", "account_number"),
        ("letter", "account_number"),
    )
)

NONSTANDARD_CODE_VALUES_SQL = """
SELECT 'decision_status' AS column_name, decision_status AS value, count(*) AS rows FROM decision
WHERE decision_status IS NULL OR decision_status NOT IN ('AP', 'DL') GROUP BY 2
UNION ALL
SELECT 'letter_code', letter_code, count(*) FROM letter
WHERE letter_code IS NULL OR letter_code NOT IN ('AE001', 'AE002', 'RE001', 'RE002') GROUP BY 2
UNION ALL
SELECT 'language', language, count(*) FROM letter
WHERE language IS NULL OR language NOT IN ('English', 'French') GROUP BY 2
"""

CLEAN_DECISIONS_SQL = r"""
SELECT acct_decision_id,
       NULLIF(upper(regexp_replace(decision_status, '^\s+|\s+$', '', 'g')), '') AS decision_status,
       decision_date, reason_code
FROM decision
"""

CLEAN_LETTERS_SQL = r"""
WITH t AS (
  SELECT account_number,
         NULLIF(upper(regexp_replace(letter_code, '^\s+|\s+$', '', 'g')), '') AS letter_code,
         letter_trigger_date,
         nfc_normalize(NULLIF(regexp_replace(language, '^\s+|\s+$', '', 'g'), '')) AS lang,
         batch_id
  FROM letter)
SELECT account_number, letter_code, letter_trigger_date,
       upper(substr(lang, 1, 1)) || lower(substr(lang, 2)) AS language, batch_id
FROM t
"""
