"""Loading files as they come from outside: the raw comment dump, and lists whose headers vary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertone import schemas
from tickertone.functions.text import normalize_symbol

#: Names of the column that holds a list's entries, best first; without any, it is the first column.
ENTRY_COLUMNS = ("symbol", "Symbol")

_LINE = "unreadable_line"


def load_json_dump(spark: SparkSession, source: str, out: str, schema: T.StructType = schemas.RAW_COMMENT_JSON) -> DataFrame:
    """Load a dump of JSON lines into a typed table by year and month, in one pass over the dump.

    The schema is declared, never inferred. A line that is no complete JSON object, or holds a
    value of another type, gives no row but is kept with its text under ``out`` (see
    ``unreadable_lines``). Blank lines are neither. Absent fields are null, and rows without a
    year or month stay. ``out`` must not exist yet.
    """
    declared = T.StructType([*schema.fields, T.StructField(_LINE, T.StringType())])
    lines = spark.read.option("lineSep", "\n").text(source).where(F.col("value").rlike(r"\S"))
    record = F.from_json("value", declared, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _LINE})
    parsed = lines.select("value", record.alias("record"))
    broken = F.col(f"record.{_LINE}").isNotNull() | ~F.ltrim("value").startswith("{")
    fields = [F.when(~broken, F.col(f"record.{f.name}")).alias(f.name) for f in schema.fields]
    rows = parsed.select(*fields, F.when(broken, F.col("value")).alias(_LINE), (~broken).alias("readable"))
    rows.write.partitionBy("readable", "year", "month").parquet(out)
    return read_loaded_dump(spark, out, schema)


def _part(spark: SparkSession, out: str, schema: T.StructType, readable: bool) -> DataFrame:
    whole = T.StructType([*schema.fields, T.StructField(_LINE, T.StringType()), T.StructField("readable", T.BooleanType())])
    return spark.read.schema(whole).parquet(out).where(F.col("readable") == readable)


def read_loaded_dump(spark: SparkSession, out: str, schema: T.StructType = schemas.RAW_COMMENT_JSON) -> DataFrame:
    """The typed rows that ``load_json_dump`` wrote."""
    return _part(spark, out, schema, True).select(*schema.fieldNames())


def unreadable_lines(spark: SparkSession, out: str, schema: T.StructType = schemas.RAW_COMMENT_JSON) -> DataFrame:
    """The lines that ``load_json_dump`` set aside, text unchanged, as column ``line``."""
    return _part(spark, out, schema, False).select(F.col(_LINE).alias("line"))


def read_csv_text(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """A CSV file with a header as text columns c0, c1, ..., and the names its header gives them.

    Cells stay as written, with spaces, quotes and line breaks; an empty cell is null.
    Names that differ only in case stay apart.
    """
    reader = spark.read.option("multiLine", True).option("escape", '"')
    header = reader.csv(path).first()
    names = [name or "" for name in header] if header else []
    columns = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(max(1, len(names)))])
    return reader.option("header", True).schema(columns).csv(path), names


def entry_column(names: list[str]) -> str:
    """Which of the columns c0, c1, ... holds a list's entries."""
    return f"c{next((names.index(name) for name in ENTRY_COLUMNS if name in names), 0)}"


def read_symbol_file(spark: SparkSession, path: str) -> DataFrame:
    """Symbols of an exchange listing as written, as column ``symbol``."""
    rows, names = read_csv_text(spark, path)
    return rows.select(F.col(entry_column(names)).alias("symbol"))


def read_tone_file(spark: SparkSession, path: str) -> DataFrame:
    """Words of a tone dictionary with their ``positive`` and ``negative`` flags; flag columns are named in any case."""
    rows, names = read_csv_text(spark, path)
    lower = [name.lower() for name in names]
    flag = lambda name: F.col(f"c{lower.index(name)}").try_cast("int").alias(name)
    return rows.select(F.col(entry_column(names)).alias("word"), flag("positive"), flag("negative"))


def load_lists(spark: SparkSession, symbol_files: dict[str, str], tone_file: str) -> DataFrame:
    """Distinct entries of downloaded lists, as ``list_name`` and ``entry``.

    ``symbol_files`` maps a name to each listing's file; symbols are trimmed and upper-cased.
    Words of the tone dictionary are upper-cased only, and stand in 'positive' or 'negative', or
    both, if any of their lines has that flag above 0. Empty entries are dropped; 'NA' is text.
    """
    words = read_tone_file(spark, tone_file).select(F.upper("word").alias("entry"), "positive", "negative")
    lists = [words.where(F.col(name) > 0).select(F.lit(name).alias("list_name"), "entry") for name in ("positive", "negative")]
    lists += [read_symbol_file(spark, path).select(F.lit(name).alias("list_name"), normalize_symbol(F.col("symbol")).alias("entry")) for name, path in symbol_files.items()]
    found = lists[0]
    for part in lists[1:]:
        found = found.unionByName(part)
    return found.where("entry != ''").distinct()
