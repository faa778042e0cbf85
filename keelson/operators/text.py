"""Text extraction and category encoding."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelson.functions import clean_lower, clean_upper, title_token

# Rare titles grouped as "BigPotato", and spelling variants merged into the
# common titles, as the passenger recipe consolidates them.
RARE_TITLES = ["Capt", "Col", "Countess", "Dr", "Jonkheer", "Major", "Lady", "Rev", "Sir"]
TITLE_MERGES = {
    **{t: "BigPotato" for t in RARE_TITLES},
    "Mlle": "Miss",
    "Ms": "Miss",
    "Dona": "Miss",
    "Mme": "Mrs",
    "Don": "Mr",
}
# Integer codes of the consolidated titles; anything else codes as 0.
TITLE_CODES = {"BigPotato": 1, "Master": 2, "Miss": 3, "Mrs": 4, "Mr": 5}
# Codes of sex and embarkation port.
SEX_CODES = {"female": 0, "male": 1}
PORT_CODES = {"S": 0, "Q": 1, "C": 2}
# A missing port is filled with this value before encoding.
PORT_FILL = "C"


def _map(mapping: Mapping) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def extract_token(c: str | Column) -> Column:
    """The raw title of a name (see :data:`keelson.functions.TITLE_PATTERN`)."""
    return title_token(c)


def consolidate(c: str | Column, mapping: Mapping[str, str] = TITLE_MERGES) -> Column:
    """Whole-value replacement; values not in the mapping stay as they are."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.try_element_at(_map(mapping), c), c)


def encode(c: str | Column, mapping: Mapping, default=None) -> Column:
    """Code of a value; unmapped values and NULL give ``default`` (or NULL)."""
    c = F.col(c) if isinstance(c, str) else c
    coded = F.try_element_at(_map(mapping), c)
    return coded if default is None else F.coalesce(coded, F.lit(default))


def encode_strict(c: str | Column, mapping: Mapping, what: str) -> Column:
    """Code of a value; any unmapped value fails the job and names the value."""
    c = F.col(c) if isinstance(c, str) else c
    coded = F.try_element_at(_map(mapping), c)
    message = F.concat(F.lit(f"unknown {what} value: '"), F.coalesce(c, F.lit("NULL")), F.lit("'"))
    return F.when(coded.isNotNull(), coded).otherwise(F.raise_error(message).cast("int"))


def title_code(name: str | Column) -> Column:
    """Integer title feature of a name: consolidated title, then its code."""
    return encode(consolidate(extract_token(name)), TITLE_CODES, default=0)


def sex_code(sex: str | Column) -> Column:
    """female 0, male 1 after trimming and lower-casing; anything else NULL."""
    return encode(clean_lower(sex), SEX_CODES)


def port_value(embarked: str | Column) -> Column:
    """Trimmed, upper-cased port with a missing value filled by C."""
    return F.coalesce(clean_upper(embarked), F.lit(PORT_FILL))


def port_code(embarked: str | Column) -> Column:
    """S 0, Q 1, C 2 after cleaning and filling; other values fail the job."""
    return encode_strict(port_value(embarked), PORT_CODES, "embarked")
