"""Normalization of manually entered labels such as regions, carriers and statuses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelscope.functions.columns import ColumnLike, as_column
from parcelscope.schema import UNKNOWN

# Matches capitalized words separated by a space, ASCII digits or punctuation. The quantifier is
# possessive so that long free text does not overflow the regex engine's stack.
_ALREADY_CLEAN = r"\A\p{Lu}\p{Ll}*(?:(?:[ -@]| ?[!-@]+ ?)\p{Lu}\p{Ll}*)*+\z"


def strip_controls(text: ColumnLike) -> Column:
    """Remove control characters U+0000 to U+001F, including tabs and line feeds."""
    return F.regexp_replace(text, r"[\x00-\x1F]", "")


def squeeze_spaces(text: ColumnLike) -> Column:
    """Trim `text` and collapse repeated spaces. Only U+0020 counts as a space."""
    return F.regexp_replace(F.trim(text), "  +", " ")


def _capitalize_initial(initial: Column) -> Column:
    """Uppercase a letter, using title case if it would expand to several letters, e.g. ß.

    Letters whose title case would change on a second pass are left as is, for idempotence.
    """
    upper = F.upper(initial)
    title = F.initcap(initial)
    return (
        F.when(F.length(upper) == 1, upper)
        .when(title.rlike(r"\A[\p{Lu}\p{Lt}]\p{Ll}*\z"), title)
        .otherwise(initial)
    )


def proper_case(text: ColumnLike) -> Column:
    """Capitalize the first letter in each run of letters and lowercase the rest.

    `initcap` only splits words on spaces and would produce `Mid-varrow`. Using `transform` per
    word also helps codegen: Spark compiles a projection of many cleaned columns into small
    methods, rather than one that is too large to JIT-compile and runs at half speed.
    """

    def capitalize_word(word: Column) -> Column:
        # Lowercasing a dotted capital I would leave a combining dot, which splits the word.
        rest = F.replace(F.substr(word, F.lit(2)), F.lit("İ"), F.lit("i"))
        return F.concat(_capitalize_initial(F.substring(word, 1, 1)), F.lower(rest))

    words = F.regexp_extract_all(text, F.lit(r"\p{L}+\P{L}*|\P{L}+"), 0)
    return F.array_join(F.transform(words, capitalize_word), "")


def standardize_label(text: ColumnLike, default: str = UNKNOWN) -> Column:
    """Normalize a label, returning `default` if it is null or empty after cleaning.

    Most labels are already clean, so a single regex match serves as a fast path.
    """
    text = as_column(text)
    return (
        F.when(text.rlike(_ALREADY_CLEAN), text)
        .when(
            text.rlike(r"[^\x00-\x20]"),
            proper_case(squeeze_spaces(strip_controls(text))),
        )
        .otherwise(default)
    )


def empty_to_null(text: ColumnLike) -> Column:
    """Convert empty strings to null. Strings containing only spaces are preserved."""
    text = as_column(text)
    return F.when(text != "", text)


def is_blank(text: ColumnLike) -> Column:
    """Check whether `text` is null, empty or only spaces."""
    return as_column(text).isNull() | (F.trim(text) == "")
