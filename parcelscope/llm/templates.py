"""Normalize text into templates by masking numbers, units and names with typed placeholders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER, NAME = "<number>", "<name>"

# English number words, masked with the same placeholder as digits.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen "
    "sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety "
    "hundred thousand million billion"
).split()

# Units grouped by the quantity they measure. Units in a group are treated as interchangeable.
UNITS = {
    "<length>": "mm cm m km millimeter millimeters centimeter centimeters meter meters metre "
    "metres kilometer kilometers kilometre kilometres inch inches foot feet yard yards mile miles",
    "<mass>": "mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs "
    "pound pounds",
    "<volume>": "ml l milliliter milliliters liter liters litre litres cup cups pint pints "
    "gallon gallons",
    "<time>": "ms sec second seconds min minute minutes h hr hour hours day days week weeks "
    "month months year years",
    "<speed>": "mph kph knot knots",
    "<temperature>": "celsius fahrenheit kelvin",
    "<money>": "$ € £ ¥ cent cents dollar dollars euro euros yen rupee rupees usd eur gbp",
    "<share>": "% percent",
}

# Matches a word, a number with its separators, or a percent or currency sign.
_TOKEN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++){0,6}|[%\p{Sc}]"


def is_placeholder(token: Column) -> Column:
    """Return whether a template token is a placeholder rather than a literal word."""
    return token.startswith("<")


def _mask_quantity(word: Column) -> Column:
    terms_by_placeholder = {NUMBER: NUMBER_WORDS} | {
        name: units.split() for name, units in UNITS.items()
    }
    placeholder = F.coalesce(
        *[
            F.when(word.isin(terms), name)
            for name, terms in terms_by_placeholder.items()
        ]
    )
    is_quantity_term = word.isin(
        [term for terms in terms_by_placeholder.values() for term in terms]
    )
    starts_with_digit = (word < ":") & (word >= "0")
    return (
        F.when(starts_with_digit, NUMBER)
        .when(is_quantity_term, placeholder)
        .otherwise(word)
    )


def _mask_name(written: Column, token: Column) -> Column:
    is_name = (
        (written != token)
        & ~is_placeholder(token)
        & written.rlike(r"^\p{Lu}\p{M}*\p{Ll}")
    )
    return F.when(is_name, NAME).otherwise(token)


def with_templates(texts: DataFrame) -> DataFrame:
    """Replace the `text` column with three array columns, each with one element per token.

    `words` holds the lowercased tokens. `caseless` masks numbers and units, and is
    case-insensitive. `template` additionally masks capitalized words as names.
    Punctuation and whitespace are dropped.
    """
    # ß uppercases to SS, so fold it to "ss" for case-insensitive comparison.
    casefolded = F.replace(
        F.lower(F.array_join("written", " ")), F.lit("ß"), F.lit("ss")
    )
    return (
        texts.withColumn("written", F.regexp_extract_all("text", F.lit(_TOKEN), 0))
        .withColumn("words", F.split(casefolded, " "))
        .withColumn("caseless", F.transform("words", _mask_quantity))
        .withColumn("template", F.zip_with("written", "caseless", _mask_name))
        .drop("text", "written")
    )
