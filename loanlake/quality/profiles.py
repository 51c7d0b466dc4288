"""Column profiling for the raw loans. Duplicate rows are included."""

import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.schema import CORE_COLUMNS, GRADES, NUMERIC_CORE_COLUMNS, PURPOSES

_STANDARD_VALUES = {"loan_grade": GRADES, "loan_intent": PURPOSES}


def profile_loan_columns(loans: DataFrame) -> DataFrame:
    """Profile each core column's nulls, cardinality, range and spread. NaN counts as null."""
    core_df = loans.select(
        *(
            (
                F.nanvl(F.col(name).cast("double"), F.lit(None)).alias(name)
                if name in NUMERIC_CORE_COLUMNS
                else F.col(name)
            )
            for name in CORE_COLUMNS
        )
    )
    agg_funcs = {
        "min_value": F.min,
        "max_value": F.max,
        "mean_value": F.avg,
        "stddev_value": F.stddev,
    }

    def summarize(name: str) -> Column:
        is_numeric = name in NUMERIC_CORE_COLUMNS
        null_lit = F.lit(None).cast("double")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("missing_count"),
            *(
                (fn(name) if is_numeric else null_lit).alias(key)
                for key, fn in agg_funcs.items()
            ),
        )

    stats = core_df.agg(F.array(*map(summarize, CORE_COLUMNS)).alias("all")).select(
        F.inline("all")
    )
    return stats.join(_frequency_stats(core_df), "column_name", "left").select(
        "column_name",
        "row_count",
        "missing_count",
        F.zeroifnull("distinct_count").alias("distinct_count"),
        F.zeroifnull("commonest_count").alias("commonest_count"),
        *agg_funcs,
    )


def map_category_spellings(loans: DataFrame) -> DataFrame:
    """Map each observed spelling of grade and purpose to its standard value."""
    raw = F.col("raw_value")
    standard = F.col("standard_value")
    standard_value = F.coalesce(
        *(
            F.when(F.col("column_name") == name, standard_spelling(raw, name))
            for name in _STANDARD_VALUES
        )
    )
    verdict = (
        F.when(raw.isNull(), "missing")
        .when(raw == standard, "standard")
        .when(standard.isNotNull(), "variant")
        .otherwise("unknown")
    )
    return (
        loans.unpivot([], list(_STANDARD_VALUES), "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
        .withColumn("standard_value", standard_value)
        .select("column_name", raw, standard, verdict.alias("verdict"), "row_count")
    )


def standardize_spellings(loans: DataFrame) -> DataFrame:
    """Standardize variant spellings of grade and purpose, leaving other values unchanged."""

    def standardize(name: str) -> Column:
        text = F.col(name)
        replacement = F.when(
            ~text.isin(*_STANDARD_VALUES[name]), standard_spelling(text, name)
        )
        return F.coalesce(replacement, text)

    return loans.withColumns({name: standardize(name) for name in _STANDARD_VALUES})


def standard_spelling(text: Column, column_name: str) -> Column:
    """Return the matching standard grade or purpose, ignoring case, accents and separators."""
    unaccented = F.translate(text, *_accented_and_plain_letters())
    normalized = F.upper(F.regexp_replace(unaccented, r"(?U)[\p{M}\s_\-‐‑]", ""))
    return F.when(normalized.isin(*_STANDARD_VALUES[column_name]), normalized)


def _frequency_stats(df: DataFrame) -> DataFrame:
    """Return each column's distinct count and the frequency of its most common value."""
    column_name = F.coalesce(*(F.when(F.isnotnull(name), name) for name in df.columns))
    return (
        df.groupingSets([[name] for name in df.columns], *df.columns)
        .count()
        .groupBy(column_name.alias("column_name"))
        .agg(
            F.count("*").alias("distinct_count"),
            F.max("count").alias("commonest_count"),
        )
    )


@cache
def _accented_and_plain_letters() -> tuple[str, str]:
    """Return accented characters and their ASCII base letters, using Unicode decomposition."""
    bases = {
        char: unicodedata.normalize("NFD", char)[0]
        for char in map(chr, range(0x80, 0x2200))
    }
    letters = {
        char: base for char, base in bases.items() if base.isascii() and base.isalpha()
    }
    return "".join(letters), "".join(letters.values())
