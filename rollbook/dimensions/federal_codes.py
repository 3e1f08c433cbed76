"""Student subgroup abbreviations used in federal report files."""

from pyspark.sql import DataFrame, SparkSession

from rollbook import domains
from rollbook.functions.text import clean_code, decode
from rollbook.functions.unknowns import MISSING
from rollbook.operators.frames import (
    create_literal_df,
    with_columns,
    last_per_key,
    union_by_name,
)
from rollbook.sources.quoted_csv import read_csv

# Maps standard codes to federal codes, by attribute. Not every standard code has one.
FEDERAL_CODES = {
    "race": {
        "AmericanIndianorAlaskaNative": "AM7",
        "Asian": "AS7",
        "BlackorAfricanAmerican": "BL7",
        "NativeHawaiianorOtherPacificIslander": "PI7",
        "White": "WH7",
        domains.SEVERAL_RACES: "MU7",
        domains.HISPANIC: "HI7",
    },
    "sex": {"Male": "M", "Female": "F"},
    "economic": {"Yes": "ECODIS"},
    "english_learner": {"Yes": "LEP", "No": "NLEP"},
    "perkins_english_learner": {"Yes": "LEPP"},
    "homeless": {"Yes": "HOMELSENRL"},
    "homeless_unaccompanied": {"Yes": "UY"},
    "migrant": {"Yes": "MS"},
    "foster": {"Yes": "FOSTERCARE", "No": "NONFOSTERCARE"},
    "section504": {"Yes": "SECTION504", "No": "NONSECTION504"},
    "immigrant": {"Yes": "PART"},
    "idea": {"Yes": "IDEA"},
}


def federal_code(attribute: str, value: str) -> str:
    """Return SQL that maps an attribute's ``value`` to its federal code, or MISSING if unmapped."""
    return decode(value, FEDERAL_CODES[attribute], MISSING)


def build_federal_code_table(
    spark: SparkSession, csv_path: str | None = None
) -> DataFrame:
    """Map each normalized ``category`` and ``value`` to its ``federal_code`` and ``description``.

    An optional CSV file with these four columns extends and overrides the built-in codes.
    """
    schema = "category string, value string, federal_code string, description string"
    defaults = [
        (name, *entry, None)
        for name, codes in FEDERAL_CODES.items()
        for entry in codes.items()
    ]
    rows = with_columns(create_literal_df(spark, defaults, schema), given="false")
    if csv_path:
        overrides = read_csv(spark, csv_path, schema).replace("", None)
        rows = union_by_name([rows, with_columns(overrides, given="true")])
    normalized = with_columns(
        rows, category=clean_code("category"), value=clean_code("value")
    )
    return last_per_key(
        normalized, ["category", "value"], "struct(given, federal_code, description)"
    )
