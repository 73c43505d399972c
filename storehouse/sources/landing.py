"""Landing-area JSON: typed reads with a quarantine, drift reports, API pages and NDJSON writes.

Landed order and order-line files hold one JSON object per line. A line is
read in two steps that stay inside Spark's JSON functions:

1. ``from_json`` with every known field as text, which keeps the raw value of
   numbers, quoted numbers and strings alike;
2. a ``try_cast`` of each raw value to the bronze type (timestamps go through
   ``parse_iso_utc``).

A non-blank line is malformed when it is not one JSON object, or when a known
field is present but its value cannot be read as the field's type. Blank and
whitespace-only lines are skipped. Unknown fields are dropped (and reported by
``schema_drift``).
"""

from __future__ import annotations

import datetime as _dt
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storehouse.functions.calendar import parse_iso_utc
from storehouse.sources.schemas import ENTITY_SCHEMAS, ORDERS_SCHEMA, PRODUCT_RECORD_SCHEMA, USER_RECORD_SCHEMA

# JSON text options for landing files: microsecond timestamps and explicit nulls.
NDJSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
    "encoding": "UTF-8",
}

# How landed lines are parsed: JSON as the standard has it.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_BLANK = r"^\s*$"
_DECIMAL = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _as_text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def _typed(raw: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, T.TimestampNTZType):
        return parse_iso_utc(raw)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        # Integral text only: "12" and 12 read, 12.5 does not.
        return F.when(F.trim(raw).rlike(r"^[+-]?\d+$"), F.trim(raw).try_cast(dtype))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(raw.rlike(_DECIMAL), F.trim(raw).try_cast(dtype))
    return raw.try_cast(dtype)


def is_blank(line: Column) -> Column:
    return line.isNull() | line.rlike(_BLANK)


def is_one_object(line: Column) -> Column:
    """True for a line that holds exactly one complete JSON object, with JSON white space around it.

    Spark's parser stops after the first value, so the line is read as the
    first of two elements of an array: whatever else it holds breaks the array
    or adds elements.
    """
    end = "end of line"
    both = F.from_json(F.concat(F.lit("["), line, F.lit(f',"{end}"]')), T.ArrayType(T.StringType()), STRICT_JSON)
    whole = (F.size(both) == 2) & (F.get(both, F.lit(1)) == end)
    return F.coalesce(whole & F.btrim(line, F.lit(" \t\r\n")).startswith("{"), F.lit(False))


def parse_lines(lines: DataFrame, schema: T.StructType, line_col: str = "line") -> DataFrame:
    """Add ``_record`` (the typed struct) and ``_malformed`` to non-blank landed lines.

    Blank lines are dropped. Every other input row stays, so the well-formed
    rows and the quarantine together account for each non-blank line once.

    The results are inlined from an array of one: a filter on ``_malformed``
    can't move below that, where it would parse the line again for every field.
    """
    line = F.col(line_col)
    raw = F.from_json(line, _as_text_schema(schema), STRICT_JSON)
    parsed = lines.where(~is_blank(line)).withColumns({"_json": raw, "_one": is_one_object(line)})
    typed = F.struct(*(_typed(F.col(f"_json.{f.name}"), f.dataType).alias(f.name) for f in schema.fields))
    once = F.struct(typed.alias("_record"), F.col("_json").alias("_raw"), F.col("_one").alias("_whole"))
    parsed = parsed.select(*lines.columns, F.inline(F.array(once)))
    unreadable = reduce(lambda a, b: a | b, (F.col(f"_raw.{f.name}").isNotNull() & F.col(f"_record.{f.name}").isNull() for f in schema.fields))
    malformed = ~F.col("_whole") | F.col("_raw").isNull() | F.coalesce(unreadable, F.lit(False))
    return parsed.withColumn("_malformed", malformed).drop("_raw", "_whole")


def entity_lines(landing_lines: DataFrame, entity: str) -> DataFrame:
    return landing_lines.where(F.col("entity") == entity)


def read_landing(landing_lines: DataFrame, entity: str) -> DataFrame:
    """Typed bronze rows of every well-formed landed line of ``entity`` ('orders' or 'order_items')."""
    schema = ENTITY_SCHEMAS[entity]
    parsed = parse_lines(entity_lines(landing_lines, entity), schema)
    return parsed.where(~F.col("_malformed")).select("_record.*")


def quarantine(landing_lines: DataFrame, entities: tuple[str, ...] = ("orders", "order_items")) -> DataFrame:
    """Malformed landed lines with their entity, day, file and line number, text unchanged."""
    parts = []
    for entity in entities:
        parsed = parse_lines(entity_lines(landing_lines, entity), ENTITY_SCHEMAS[entity])
        parts.append(parsed.where(F.col("_malformed")).select("entity", "dt", "file_path", "line_no", "line"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_drift(landing_lines: DataFrame, entities: tuple[str, ...] = ("orders", "order_items")) -> DataFrame:
    """(entity, field_name, kind, lines): unknown top-level fields ('extra') and absent known fields ('missing').

    Only well-formed lines count; a JSON null counts as present.
    """
    parts = []
    for entity in entities:
        known = [f.name for f in ENTITY_SCHEMAS[entity].fields]
        ok = parse_lines(entity_lines(landing_lines, entity), ENTITY_SCHEMAS[entity]).where(~F.col("_malformed"))
        keys = F.array_distinct(F.json_object_keys(F.col("line")))
        known_arr = F.array(*[F.lit(k) for k in known])
        both = ok.select(
            F.lit(entity).alias("entity"),
            F.array_except(keys, known_arr).alias("extra"),
            F.array_except(known_arr, keys).alias("missing"),
        )
        extra = both.select("entity", F.explode("extra").alias("field_name"), F.lit("extra").alias("kind"))
        missing = both.select("entity", F.explode("missing").alias("field_name"), F.lit("missing").alias("kind"))
        parts.append(extra.unionByName(missing))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("entity", "field_name", "kind").agg(F.count(F.lit(1)).alias("lines"))


# ------------------------------------------------------------ API pages ----

def _page_schema(field: str, record: T.StructType) -> T.StructType:
    return T.StructType([
        T.StructField(field, T.ArrayType(record)),
        T.StructField("total", T.StringType()),
        T.StructField("skip", T.StringType()),
        T.StructField("limit", T.StringType()),
    ])


_USER_PAGE_RECORD = T.StructType([
    T.StructField(name, T.StringType())
    for name in ["id", "firstName", "lastName", "email", "phone", "gender", "age", "birthDate", "role"]
] + [T.StructField("address", T.StructType([T.StructField("postalCode", T.StringType())]))])

_PRODUCT_PAGE_RECORD = T.StructType([
    T.StructField(name, T.StringType())
    for name in ["id", "title", "category", "brand", "price", "discountPercentage", "rating", "stock"]
] + [T.StructField("tags", T.ArrayType(T.StringType()))])


def _integral(raw: Column) -> Column:
    return _typed(raw, T.LongType())


def r(field: str) -> Column:
    """A field of the unwrapped record."""
    return F.col(f"_r.{field}")


def unwrap_records(pages: DataFrame, field: str, record: T.StructType) -> DataFrame:
    """One row per element of the ``field`` list of each page line, with the page's ``dt``."""
    parsed = pages.select("dt", F.from_json(F.col("line"), _page_schema(field, record)).alias("_p"))
    return parsed.select("dt", F.explode(F.col(f"_p.{field}")).alias("_r"))


def unwrap_user_pages(landing_lines: DataFrame) -> DataFrame:
    """Typed user records from saved user API pages; postal codes stay text with leading zeros."""
    recs = unwrap_records(entity_lines(landing_lines, "users_api"), "users", _USER_PAGE_RECORD)
    return recs.select(
        _integral(r("id")).alias("id"),
        r("firstName").alias("firstName"),
        r("lastName").alias("lastName"),
        r("email").alias("email"),
        r("phone").alias("phone"),
        r("gender").alias("gender"),
        _integral(r("age")).alias("age"),
        r("birthDate").try_cast("date").alias("birthDate"),
        r("role").alias("role"),
        F.col("_r.address.postalCode").alias("postal_code"),
        "dt",
    )


def unwrap_product_pages(landing_lines: DataFrame) -> DataFrame:
    """Typed product records from saved catalog API pages; tags keep their order."""
    recs = unwrap_records(entity_lines(landing_lines, "products_api"), "products", _PRODUCT_PAGE_RECORD)
    return recs.select(
        _integral(r("id")).alias("id"),
        r("title").alias("title"),
        r("category").alias("category"),
        r("brand").alias("brand"),
        r("price").try_cast("double").alias("price"),
        r("discountPercentage").try_cast("double").alias("discountPercentage"),
        r("rating").try_cast("double").alias("rating"),
        _integral(r("stock")).alias("stock"),
        r("tags").alias("tags"),
        "dt",
    )


# --------------------------------------------------------------- conform ----

def text_schema(dtype: T.DataType) -> T.DataType:
    """The same shape with every leaf as text, so any JSON scalar is kept as sent."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, text_schema(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(text_schema(dtype.elementType))
    return T.StringType()


def conform(col: Column, dtype: T.DataType) -> Column:
    """Cast a text-leaved value to ``dtype``, through nested structs and arrays.

    Quoted numbers read as numbers, ISO text as dates and UTC timestamps; a
    leaf that cannot be read becomes NULL.
    """
    if isinstance(dtype, T.StructType):
        fields = [conform(col.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(col.isNull(), F.lit(None).cast(dtype)).otherwise(F.struct(*fields))
    if isinstance(dtype, T.ArrayType):
        return F.transform(col, lambda x: conform(x, dtype.elementType))
    if isinstance(dtype, T.DateType):
        return col.try_cast("date")
    return _typed(col, dtype)


def unreadable(raw: Column, dtype: T.DataType) -> Column:
    """True when a text-leaved value holds a leaf that ``conform`` cannot read as its type."""
    if isinstance(dtype, T.StructType):
        parts = [unreadable(raw.getField(f.name), f.dataType) for f in dtype.fields]
        return raw.isNotNull() & reduce(lambda a, b: a | b, parts)
    if isinstance(dtype, T.ArrayType):
        return F.coalesce(F.exists(raw, lambda x: unreadable(x, dtype.elementType)), F.lit(False))
    return raw.isNotNull() & conform(raw, dtype).isNull()


def parse_pages(landing_lines: DataFrame, entity: str, field: str, record: T.StructType) -> DataFrame:
    """Add ``_records`` (the page's typed records) and ``_malformed`` to the non-blank lines of saved API pages.

    A page is malformed unless it is one JSON object whose ``field`` is a list
    of records with readable values.
    """
    line = F.col("line")
    raw = F.from_json(line, _page_schema(field, text_schema(record)), STRICT_JSON).getField(field)
    pages = entity_lines(landing_lines, entity).where(~is_blank(line)).withColumn("_raw", raw)
    bad = (~is_one_object(line) | F.col("_raw").isNull() | F.exists("_raw", lambda r: r.isNull())
           | unreadable(F.col("_raw"), T.ArrayType(record)))
    return pages.withColumns({
        "_records": conform(F.col("_raw"), T.ArrayType(record)), "_malformed": F.coalesce(bad, F.lit(True))}).drop("_raw")


def api_records(landing_lines: DataFrame, entity: str, field: str, record: T.StructType) -> DataFrame:
    """Every record of the readable saved API pages, typed with the full nested ``record`` schema."""
    pages = parse_pages(landing_lines, entity, field, record).where(~F.col("_malformed"))
    return pages.select(F.inline("_records"))


#: What lands: orders and lines as one record per line, users and products as saved API pages.
LANDED_ENTITIES = ("orders", "order_items", "users_api", "products_api")
_PAGES = {"users_api": ("users", USER_RECORD_SCHEMA), "products_api": ("products", PRODUCT_RECORD_SCHEMA)}


def landed_records(landing_lines: DataFrame, entity: str) -> DataFrame:
    """The non-blank lines of one of ``LANDED_ENTITIES``, read once for good: each with its typed ``records``.

    ``records`` is NULL for a line that cannot be read (``malformed``), and
    only such a line keeps its text. An order line holds one record, an API page any number.
    """
    if entity in _PAGES:
        parsed, records = parse_pages(landing_lines, entity, *_PAGES[entity]), F.col("_records")
    else:
        parsed, records = parse_lines(entity_lines(landing_lines, entity), ENTITY_SCHEMAS[entity]), F.array("_record")
    bad = F.col("_malformed")
    return parsed.select("entity", "dt", "file_path", "line_no", F.when(bad, F.col("line")).alias("line"),
                         F.when(~bad, records).alias("records"), bad.alias("malformed"))


# -------------------------------------------------------------- writing ----

def write_landing(df: DataFrame, root: str, entity: str, dt: _dt.date | str) -> str:
    """Write rows as NDJSON to ``<root>/<entity>/dt=<dt>/`` and return that folder.

    The day's earlier files are replaced, also by no rows; other days are
    untouched. NULLs are written as JSON null and timestamps keep microseconds.
    """
    folder = f"{root.rstrip('/')}/{entity}/dt={dt}"
    df.write.mode("overwrite").options(**NDJSON_OPTIONS).json(folder)
    return folder


def read_landed_json(spark: SparkSession, path: str, schema: T.StructType = ORDERS_SCHEMA) -> DataFrame:
    """Read landed NDJSON with an explicit schema (no inference)."""
    return spark.read.schema(schema).options(**NDJSON_OPTIONS).json(path)


#: How types of Spark's VARIANT are written as column types. What is missing, empty or differs from line to line is text.
_COLUMN_TYPES = {"OBJECT<>": "STRING", "OBJECT": "STRUCT", "VOID": "STRING", "VARIANT": "STRING"}


def _column_type(variant_type: str) -> T.DataType:
    def column(found: re.Match) -> str:
        name, fraction = found["name"], found["fraction"]
        if name:
            return f"{name if name.startswith('`') else f'`{name}`'}: "
        return "DOUBLE" if fraction else _COLUMN_TYPES[found[0]]

    token = r"(?P<name>`(?:[^`]|``)*`|\w+): |(?P<fraction>DECIMAL\(\d+, ?[1-9]\d*\))|OBJECT<>|OBJECT|VOID|VARIANT"
    return T.DataType.fromDDL(re.sub(token, column, variant_type))


def infer_schemas(landing_lines: DataFrame) -> dict[str, T.StructType]:
    """Infer a nested schema for each landed entity, in one pass over all lines.

    Every line that is one JSON object counts; others don't, nor do objects that
    name a field twice. An entity without such a line has no fields.
    """
    line = F.when(is_one_object(F.col("line")), F.col("line"))
    found = landing_lines.groupBy("entity").agg(F.schema_of_variant_agg(F.try_parse_json(line)).alias("type")).collect()
    types = {row.entity: _column_type(row.type) for row in found}
    return {entity: kind if isinstance(kind, T.StructType) else T.StructType() for entity, kind in types.items()}
