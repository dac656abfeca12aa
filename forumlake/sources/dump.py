"""Dump files held as lines, and the XML rows in them.

A dump file is the sequence of lines of one ``(archive_name, member)``, in
``line_no`` order: an XML declaration, the root start tag, ``<row .../>``
elements, mostly one a line, with the values as CamelCase attributes, and the
root end tag. Comments may stand between them, and several parts may share a
line. A leading byte-order mark and trailing carriage returns are not content.

Every check here works line by line and per file through aggregates, so a
file is never gathered into one task: a file may be a third of all lines.
Row lines are parsed by Spark's XML reader (``from_xml``), which decodes
entities and rejects anything that is not well-formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlake.functions.names import snake_case, snake_case_column

FILE_KEY = ["archive_name", "member"]

# Options for parsing one row element per value: attributes become fields under
# their own names, values keep surrounding white space, and a line that is not
# well-formed XML lands in the corrupt-record field instead of failing the job.
CORRUPT = "_corrupt_record"
XML_OPTIONS = {
    "attributePrefix": "",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "ignoreSurroundingSpaces": "false",
    "valueTag": "_row_text",
}

# An attribute and its value as written; a value cut short runs to the end of the line.
ATTRIBUTE = r"""([^\s=<>/"']+)\s*=\s*("[^"]*("|$)|'[^']*('|$))"""

# The parts of a line. Repetitions never give back what they took, so lines of any length can be matched.
# References, repeated names and forbidden characters are left to the XML parser.
NAME = r"[A-Za-z_][-A-Za-z0-9_.:]*+"
ATTRIBUTES = r"""(?:\s++[^\s=<>/"']++\s*+=\s*+(?:"[^<"]*+"|'[^<']*+'))*+\s*+"""
COMMENT = r"<!--(?:[^-]++|-(?!-))*+-->"
GAP = rf"(?:\s++|{COMMENT})*+"
DECLARATION = r"<\?xml(?:\s[^<>]*+)?>"
ROOT_START = rf"<(?!row[\s/>]){NAME}{ATTRIBUTES}>"
ROOT_END = rf"</(?!row[\s>]){NAME}\s*+>"
ROWS = rf"(?:<row{ATTRIBUTES}(?:/>|>\s*+</row\s*+>)|\s++|{COMMENT})*+"
LINE = rf"^({DECLARATION})?+{GAP}({ROOT_START})?+({ROWS})({ROOT_END})?+{GAP}\z"

# A root element without content.
EMPTY_ROOT = rf"<((?!row[\s/>]){NAME})({ATTRIBUTES})/>"

# Between two row elements of a line; a value can't hold "<", so it can't hold this.
BETWEEN_ROWS = r"(?<=/>)\s*(?=<row)"

# How values of typed columns are written.
VALUE_PATTERNS = {
    "integer": r"^[+-]?[0-9]+\z",
    "long": r"^[+-]?[0-9]+\z",
    "timestamp_ntz": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z",
    "boolean": r"^(?i:true|false)\z",
}

BOM = "﻿"


def table_name(member: Column | str) -> Column:
    """``Posts.xml`` -> ``Posts``: the file name up to its first dot."""
    c = F.col(member) if isinstance(member, str) else member
    return F.substring_index(c, ".", 1)


def classify_lines(dump_rows: DataFrame) -> DataFrame:
    """Each dump line with its cleaned text and role in its file.

    Adds ``has_bom``; ``text``, for good lines their row elements, for others
    what is left without byte-order mark, trailing carriage returns and
    surrounding spaces; ``kind``, by what comes first (declaration, root_start,
    root_end, row, blank, comment, mixed or other); ``good`` (nothing breaks the XML);
    ``root_name`` and ``end_name`` of root tags; ``good_row`` (a good line with
    row elements), ``elements`` (how many), ``single_row`` (one ``<row .../>``
    and nothing else) and ``attributes`` (the attribute names written on a row
    line, well-formed or not).
    """
    raw = F.regexp_replace(F.col("line"), "\r+$", "")
    has_bom = raw.startswith(BOM)
    untrimmed = F.regexp_replace(F.regexp_replace(raw, "^" + BOM, ""), EMPTY_ROOT, "<$1$2></$1>")
    with_text = dump_rows.select(*dump_rows.columns, has_bom.alias("has_bom"), untrimmed.alias("_u"), F.trim(untrimmed).alias("_t"))
    # A part that the line lacks is an empty string, and so is every part of a line that doesn't match.
    parts = with_text.select(
        *dump_rows.columns, "has_bom", "_t", F.col("_u").rlike(LINE).alias("_matches"),
        *[F.regexp_extract("_u", LINE, i).alias(c) for i, c in enumerate(("_declaration", "_start", "_rows", "_end"), 1)],
    ).withColumns({
        "_rows": F.trim(F.regexp_replace(F.regexp_replace("_rows", COMMENT, ""), r">\s*+</row\s*+>", "/>")),
        "root_name": F.nullif(F.regexp_extract("_start", f"^<({NAME})", 1), F.lit("")),
        "end_name": F.nullif(F.regexp_extract("_end", f"^</({NAME})", 1), F.lit("")),
    })
    t = F.col("_t")
    # The parser stops after the first element, so the line is read as the content of one.
    probe = T.StructType([T.StructField("row", T.ArrayType(T.StructType([T.StructField("Id", T.StringType())]))),
                          T.StructField(CORRUPT, T.StringType())])
    whole = F.concat(F.when(F.col("_start") == "", "<rows>").otherwise(F.col("_start")), "_rows",
                     F.lit("</"), F.coalesce("root_name", F.lit("rows")), F.lit(">"))
    good = F.coalesce(F.col("_matches") & F.from_xml(whole, probe, XML_OPTIONS)[CORRUPT].isNull(), F.lit(False))
    kind = (
        F.when(t == "", "blank")
        .when(t.rlike(r"^<row(\s|/|>|$)"), "row")
        .when(~F.col("_matches"), "other")
        .when(F.col("_declaration") != "", "declaration")
        .when(F.col("root_name").isNotNull(), "root_start")
        .when((F.col("_rows") == "") & F.col("end_name").isNotNull(), "root_end")
        .when(F.col("_rows") == "", "comment")
        .otherwise("mixed")
    )
    judged = parts.withColumns({"good": good, "kind": kind})
    has_rows = F.col("good") & (F.col("_rows") != "")
    text = F.when(has_rows, F.col("_rows")).otherwise(t)
    elements = F.when(has_rows, F.size(F.split("_rows", BETWEEN_ROWS))).otherwise(0)
    return judged.select(
        *dump_rows.columns, "has_bom", text.alias("text"), "kind", "good", "root_name", "end_name",
        has_rows.alias("good_row"), elements.alias("elements"),
        (has_rows & (elements == 1) & (t == F.col("_rows"))).alias("single_row"),
        F.when(has_rows | (F.col("kind") == "row"), F.regexp_extract_all(text, F.lit(ATTRIBUTE), 1))
        .otherwise(F.array().cast("array<string>")).alias("attributes"),
    )


def _first_line(cond: Column) -> Column:
    return F.min(F.when(cond, F.col("line_no")))


def dump_files(lines: DataFrame) -> DataFrame:
    """One row per dump file with its shape and whether it is well-formed.

    ``lines`` comes from ``classify_lines``. A file is well-formed when its
    parts are, in order: an optional declaration that opens the first line, one
    root start tag, row elements, and a matching root end tag, with nothing but
    comments and white space elsewhere; a byte-order mark may lead the first
    line only. ``bad_lines`` counts lines without declaration and root tags that
    are not a single well-formed ``<row .../>``; ``first_bad_line_no`` is the
    first of them.
    """
    starts, ends = F.col("root_name").isNotNull(), F.col("end_name").isNotNull()
    declares = F.col("kind") == "declaration"
    content = ~F.col("kind").isin("blank", "comment")
    bad = ~(declares | starts | ends) & ~F.col("single_row")
    agg = lines.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        F.max(F.when(content, F.col("line_no"))).alias("_last_content"),
        F.count(F.when(declares, 1)).alias("_decls"),
        _first_line(declares).alias("_decl_line"),
        F.count(F.when(starts, 1)).alias("_starts"),
        _first_line(starts).alias("_start_line"),
        F.max("root_name").alias("_start_name"),
        F.count(F.when(ends, 1)).alias("_ends"),
        F.max(F.when(ends, F.col("line_no"))).alias("_end_line"),
        F.max("end_name").alias("_end_name"),
        _first_line(F.col("good_row")).alias("_first_row"),
        F.max(F.when(F.col("good_row"), F.col("line_no"))).alias("_last_row"),
        F.count(F.when(F.col("has_bom"), 1)).alias("_boms"),
        _first_line(F.col("has_bom")).alias("_bom_line"),
        F.count(F.when(bad, 1)).alias("bad_lines"),
        _first_line(bad).alias("first_bad_line_no"),
        F.count(F.when(~F.col("good"), 1)).alias("_broken"),
        F.coalesce(F.sum("elements"), F.lit(0)).alias("rows"),
        _first_line(content).alias("_first_content"),
    )
    c = F.col
    # Parts that share a line are in order there, or the line wouldn't be good.
    well_formed = (
        (c("_broken") == 0)
        & (c("_starts") == 1) & (c("_ends") == 1)
        & (c("_start_name") == c("_end_name"))
        & (c("_decls") <= 1)
        & ((c("_decls") == 0) | (c("_decl_line") == c("first_line_no")))
        & (c("_first_content") == F.coalesce(c("_decl_line"), c("_start_line")))
        & (c("_start_line") <= F.coalesce(c("_first_row"), c("_end_line")))
        & (c("_end_line") >= F.coalesce(c("_last_row"), c("_start_line")))
        & (c("_end_line") == c("_last_content"))
        & ((c("_boms") == 0) | ((c("_boms") == 1) & (c("_bom_line") == c("first_line_no"))))
    )
    return agg.select(
        *FILE_KEY,
        table_name("member").alias("table_name"),
        "lines", "first_line_no", "last_line_no", "rows",
        F.coalesce(well_formed, F.lit(False)).alias("well_formed"),
        F.col("bad_lines").cast("long").alias("bad_lines"),
        "first_bad_line_no",
    )


def string_schema(attributes: list[str]) -> T.StructType:
    """All attributes as strings, plus the corrupt-record field."""
    return T.StructType(
        [T.StructField(a, T.StringType(), True) for a in sorted(set(attributes))]
        + [T.StructField(CORRUPT, T.StringType(), True)]
    )


def parse_rows(good_lines: DataFrame, attributes: list[str]) -> DataFrame:
    """Parse well-formed row lines into one row per element, with a string field per attribute.

    Adds ``_attrs``, a struct with a field per name in ``attributes``: the
    value with entities decoded and white space kept, null when absent.
    """
    elements = good_lines.withColumn("text", F.explode(F.split("text", BETWEEN_ROWS)))
    return elements.withColumn("_attrs", F.from_xml("text", string_schema(attributes), XML_OPTIONS))


def typed_value(value: Column, kind: T.DataType) -> Column:
    """A value in its column's type, or null if it doesn't fit.

    Whole numbers are digits with an optional sign, times an ISO date that may
    be followed by ``T`` and a time, booleans ``true`` or ``false`` in any case;
    white space around them doesn't count. Every value fits a string.
    """
    pattern = VALUE_PATTERNS.get(kind.typeName())
    if pattern is None:
        return value.cast(kind)
    bare = F.regexp_replace(value, r"^\s+|\s+$", "")
    return F.when(bare.rlike(pattern), bare.try_cast(kind))


def snake_names(attributes: list[str]) -> dict[str, str]:
    """Map attribute names to column names; two names mapping alike is an error."""
    out: dict[str, str] = {}
    seen: dict[str, str] = {}
    for a in sorted(set(attributes)):
        col = snake_case(a)
        if col in seen:
            raise ValueError(f"attributes {seen[col]!r} and {a!r} both map to column {col!r}")
        seen[col] = a
        out[a] = col
    return out


def attribute_column_names(lines: DataFrame) -> DataFrame:
    """Every attribute name on a row line, in any file, with its column name."""
    return (
        lines.where(F.col("kind") == "row")
        .select(F.explode("attributes").alias("attribute"))
        .distinct()
        .select("attribute", snake_case_column("attribute").alias("column_name"))
    )
