"""Parsing landed CSV files stored one physical line per row.

Each ``source_file`` is one CSV file whose line 1 is its header. A line is
cleaned (one trailing CR dropped, a byte-order mark dropped from line 1),
matched against a strict CSV grammar and split on the commas outside quotes,
all with built-in expressions, so parsing runs inside the scan's stage. Only
the headers (one row per file) are joined back to the lines; adaptive
execution splits the join if one file is very large.

Layouts are fixed, never inferred: a file is labelled when its header is
:data:`LABELLED_HEADER`, unlabelled when it is :data:`UNLABELLED_HEADER`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The two accepted header lines, field names in file order.
LABELLED_FIELDS = [
    "PassengerId", "Survived", "Pclass", "Name", "Sex", "Age",
    "SibSp", "Parch", "Ticket", "Fare", "Cabin", "Embarked",
]
UNLABELLED_FIELDS = [f for f in LABELLED_FIELDS if f != "Survived"]
LABELLED_HEADER = ",".join(LABELLED_FIELDS)
UNLABELLED_HEADER = ",".join(UNLABELLED_FIELDS)

# A whole line of comma-separated fields: each field is either quoted, with
# doubled quotes inside, or free of quotes and commas. Possessive quantifiers
# keep matching linear on long lines.
CSV_LINE = r'^(?:"(?:[^"]++|"")*+"|[^",]*+)(?:,(?:"(?:[^"]++|"")*+"|[^",]*+))*+\z'
# A comma outside quotes: an even number of quotes follows it.
FIELD_SEPARATOR = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'
INTEGER = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# Output columns: lower-cased field names, passenger_id for PassengerId.
OUTPUT_TYPES = {
    "passenger_id": "bigint",
    "survived": "int",
    "pclass": "int",
    "name": "string",
    "sex": "string",
    "age": "double",
    "sibsp": "int",
    "parch": "int",
    "ticket": "string",
    "fare": "double",
    "cabin": "string",
    "embarked": "string",
}
OUTPUT_COLUMNS = ["source_file", "line_no", "labelled", *OUTPUT_TYPES]


def _column_name(field: str) -> str:
    return "passenger_id" if field == "PassengerId" else field.lower()


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop one trailing CR, and a leading byte-order mark on line 1."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^\\ufeff", "")).otherwise(no_cr)


def _unquote(x: Column) -> Column:
    """Field text: outer quotes removed and doubled quotes halved; empty is NULL."""
    inner = F.regexp_replace(F.regexp_replace(x, r'^"|"\z', ""), '""', '"')
    value = F.when(x.startswith('"'), inner).otherwise(x)
    return F.when(value == "", F.lit(None)).otherwise(value)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify and type landed lines in one pass.

    ``lines`` has source_file, line_no and line; repeated (source_file,
    line_no) rows are copies and count once. Every data line comes out once
    with ``kind`` 'labelled', 'unlabelled' or 'quarantine', the typed
    :data:`OUTPUT_COLUMNS` (NULL for quarantined lines) and the raw line.
    Blank lines and repeated header lines are dropped.
    """
    distinct_lines = lines.dropDuplicates(["source_file", "line_no"])
    cleaned = distinct_lines.withColumn("_text", clean_line(F.col("line"), F.col("line_no")))
    headers = cleaned.filter(F.col("line_no") == 1).select(
        "source_file", F.col("_text").alias("_header")
    )
    body = cleaned.filter(F.col("line_no") > 1).join(headers, "source_file", "left")
    body = body.filter(
        (F.trim(F.col("_text")) != "") & ~F.coalesce(F.col("_text") == F.col("_header"), F.lit(False))
    )
    labelled = F.col("_header") == F.lit(LABELLED_HEADER)
    unlabelled = F.col("_header") == F.lit(UNLABELLED_HEADER)
    fields = F.split(F.col("_text"), FIELD_SEPARATOR, -1)
    parsed = body.select(
        "source_file",
        "line_no",
        "line",
        labelled.alias("labelled"),
        unlabelled.alias("_unlabelled"),
        F.col("_text").rlike(CSV_LINE).alias("_wellformed"),
        fields.alias("_f"),
    )

    def field(name: str) -> Column:
        # Plain per-field expressions (no lambda over the array) keep the
        # projection inside whole-stage code generation.
        lab = _unquote(F.try_element_at(F.col("_f"), F.lit(LABELLED_FIELDS.index(name) + 1)))
        if name not in UNLABELLED_FIELDS:
            return F.when(F.col("labelled"), lab)
        unl = _unquote(F.try_element_at(F.col("_f"), F.lit(UNLABELLED_FIELDS.index(name) + 1)))
        return F.when(F.col("labelled"), lab).otherwise(unl)

    count_ok = F.when(F.col("labelled"), F.size("_f") == len(LABELLED_FIELDS)).otherwise(
        F.size("_f") == len(UNLABELLED_FIELDS)
    )
    raw = {f: field(f) for f in LABELLED_FIELDS}

    def number(name: str, pattern: str) -> Column:
        """Whether a field is a number that its column can hold."""
        fits = raw[name].try_cast(OUTPUT_TYPES[_column_name(name)]).isNotNull()
        return F.coalesce(raw[name].rlike(pattern) & fits, F.lit(False))

    def optional(name: str, pattern: str) -> Column:
        return raw[name].isNull() | number(name, pattern)

    valid = (
        (F.col("labelled") | F.col("_unlabelled"))
        & F.col("_wellformed")
        & count_ok
        & number("PassengerId", INTEGER)
        & number("SibSp", INTEGER)
        & number("Parch", INTEGER)
        & (~F.col("labelled") | F.coalesce(raw["Survived"].isin("0", "1"), F.lit(False)))
        & optional("Pclass", INTEGER)
        & optional("Age", DECIMAL)
        & optional("Fare", DECIMAL)
    )
    ok = F.coalesce(valid, F.lit(False))
    kind = F.when(~ok, "quarantine").when(F.col("labelled"), "labelled").otherwise("unlabelled")
    typed = [
        F.when(ok, raw[f].try_cast(OUTPUT_TYPES[_column_name(f)])).alias(_column_name(f))
        for f in LABELLED_FIELDS
    ]
    return parsed.select(
        "source_file",
        "line_no",
        F.when(ok, F.col("labelled")).alias("labelled"),
        *typed,
        "line",
        kind.alias("kind"),
    ).select(*OUTPUT_COLUMNS, "line", "kind")


def typed_rows(parsed: DataFrame, kind: str | None = None) -> DataFrame:
    """Valid rows of :func:`parse_lines` output (of one kind, if given)."""
    keep = F.col("kind") != "quarantine" if kind is None else F.col("kind") == kind
    return parsed.filter(keep).select(*OUTPUT_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("kind") == "quarantine").select("source_file", "line_no", "line")
