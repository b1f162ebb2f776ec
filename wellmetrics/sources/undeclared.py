"""CSV files of unknown columns and types: what each column holds, per file and over all files, and one typed table of them.

Types are found by an aggregate that combines on each partition, so any number of files, and files of any size, take one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellmetrics.sources.files import MISSING_TOKENS
from wellmetrics.sources.storage import saved

# The types a column can have, the narrowest first. A cell is described by the sum of the numbers of all types it fits.
CELL_TYPES = {"bigint": 1, "double": 2, "timestamp": 4}
ANY_TYPE = sum(CELL_TYPES.values())

_WHOLE = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)\z"
_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)?\z"
# A comma outside quotes: an even number of quotes follows.
_CELL_END = r',(?=(?:[^"]*"[^"]*")*[^"]*\z)'


def fitting_types(cell: Column) -> Column:
    """The types that a cell's text fits, as the sum of their numbers in ``CELL_TYPES``; a missing cell fits all."""
    whole = cell.rlike(_WHOLE) & cell.try_cast("bigint").isNotNull()
    time = cell.rlike(_TIME) & cell.try_cast("timestamp_ntz").isNotNull()
    return (
        F.when(is_missing(cell), ANY_TYPE)
        .when(whole, CELL_TYPES["bigint"] + CELL_TYPES["double"])
        .when(cell.rlike(_DECIMAL), CELL_TYPES["double"])
        .when(time, CELL_TYPES["timestamp"])
        .otherwise(0)
    )


def is_missing(cell: Column) -> Column:
    return cell.isNull() | cell.isin(*MISSING_TOKENS)


def narrowest_type(fitting: Column) -> Column:
    """The first type in ``fitting``; columns without any value are ``double``, those that fit nothing ``string``."""
    found = F.when(fitting == ANY_TYPE, "double")
    for name, number in CELL_TYPES.items():
        found = found.when(fitting.bitwiseAND(number) > 0, name)
    return found.otherwise("string")


def header_cells(header: Column) -> Column:
    """The cells of a header line, without the quotes around them."""
    cells = F.split(F.regexp_replace(header, "\\A\ufeff|\r\\z", ""), _CELL_END)
    return F.transform(cells, lambda c: F.replace(F.regexp_replace(c, r'\A"|"\z', ""), F.lit('""'), F.lit('"')))


def column_names(cells: str) -> Column:
    """Header cells as names: an empty one becomes ``Unnamed: <position>``, a repeated one gets ``.1``, ``.2`` and so on."""

    def named(c: Column, i: Column) -> Column:
        earlier = F.size(F.filter(F.slice(cells, 1, i), lambda other: other == c))
        return F.when(c == "", F.concat(F.lit("Unnamed: "), i)).when(earlier == 0, c).otherwise(F.concat(c, F.lit("."), earlier))

    return F.transform(cells, named)


class UndeclaredSheets:
    """The CSV files under a folder, each with a header line. Every file may have columns of its own, in its own order.

    The first pass reads lines: it finds the headers, and which files hold quoted line breaks. Only those have to be read by one
    task each. Headers themselves hold no line breaks. Cells beyond a file's header are ignored; empty files count as absent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        lines = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(folder)
        quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
        place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place")
        lines = lines.select(F.col("_metadata.file_path").alias("file"), "value", place, (quotes % 2).alias("odd_quotes"))
        found = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"), F.max("odd_quotes").alias("odd_quotes"))
        # One row per file, as in Spark's own list of the files it is to read.
        cells = found.select("file", header_cells(F.col("header")).alias("cells"), (F.col("odd_quotes") > 0).alias("broken"))
        self.files = saved(saved(cells).select("file", column_names("cells").alias("names"), "broken"))
        paths = {broken: [] for broken in (False, True)}
        for row in self.files.select("file", "broken").collect():
            paths[row["broken"]].append(row["file"])
        self.width = self.files.agg(F.max(F.size("names"))).first()[0] or 0
        self.spark, self.paths = spark, paths

    def cells(self) -> DataFrame:
        """``(file, c0, c1, ...)``: the text of every data line's cells by position."""
        schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(self.width)])
        parts = []
        for broken, paths in self.paths.items():
            if paths:
                rows = self.spark.read.csv(paths, schema=schema, header=True, quote='"', escape='"', multiLine=broken, emptyValue="")
                parts.append(rows.select(F.col("_metadata.file_path").alias("file"), *schema.names))
        if not parts:
            return self.spark.createDataFrame([], T.StructType([T.StructField("file", T.StringType()), *schema.fields]))
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def column_types(self) -> DataFrame:
        """``(file, column_name, position, type_in_file, common_type, missing)``, one row per file and column.

        ``type_in_file`` is the first of bigint, double, timestamp and string that all the file's cells fit, ``common_type`` the same over
        all files with a column of this name, ``missing`` the file's cells without a value.
        """
        if not self.width:
            names = "file string, column_name string, position int, type_in_file string, common_type string, missing bigint"
            return self.spark.createDataFrame([], names)
        places = range(self.width)
        # The cells are looked at before they are summed up: as one step it would be too large for Spark to compile.
        fitting = [fitting_types(F.col(f"c{i}")).alias(f"fitting{i}") for i in places]
        missing = [is_missing(F.col(f"c{i}")).alias(f"missing{i}") for i in places]
        described = self.cells().select("file", *fitting, *missing)
        sums = [F.bit_and(f"fitting{i}").alias(f"fitting{i}") for i in places]
        by_file = described.groupBy("file").agg(*sums, *[F.count_if(f"missing{i}").alias(f"missing{i}") for i in places])
        found = F.array(*[F.struct(F.col(f"fitting{i}").alias("fitting"), F.col(f"missing{i}").alias("missing")) for i in places])
        by_file = by_file.select("file", found.alias("found"))
        columns = self.files.join(by_file, "file", "left").select("file", "found", F.posexplode("names").alias("position", "column_name"))
        figures = F.get("found", F.col("position"))
        columns = columns.select(
            "file",
            "column_name",
            "position",
            F.coalesce(figures["fitting"], F.lit(ANY_TYPE)).alias("fitting"),
            F.coalesce(figures["missing"], F.lit(0)).alias("missing"),
        )
        # One row per file and column, used twice.
        columns = saved(columns)
        common = columns.groupBy("column_name").agg(narrowest_type(F.bit_and("fitting")).alias("common_type"))
        in_file = narrowest_type(F.col("fitting")).alias("type_in_file")
        return columns.join(common, "column_name").select("file", "column_name", "position", in_file, "common_type", "missing")

    def typed_rows(self, types: DataFrame) -> DataFrame:
        """Every data line of every file, with the ``common_type`` that ``types`` gives to each column; missing cells, and columns that a
        file lacks, are null."""
        # One row per column name.
        common = types.groupBy("column_name").agg(F.first("common_type").alias("type"), F.min("position").alias("position"))
        columns = [(r["column_name"], r["type"]) for r in common.orderBy("position", "column_name").collect()]
        layouts = self.files.select("names").distinct().limit(2).collect()
        rows = self.cells()
        if len(layouts) == 1:
            cells = {name: F.col(f"c{i}") for i, name in enumerate(layouts[0]["names"])}
        else:
            places = F.array(*[F.array_position("names", name) - 1 for name, _ in columns]).alias("places")
            rows = rows.join(self.files.select("file", places), "file")
            row = F.array(*[F.col(f"c{i}") for i in range(self.width)])
            place = [F.get("places", F.lit(i)).cast("int") for i in range(len(columns))]
            cells = {name: F.when(place[i] >= 0, F.get(row, place[i])) for i, (name, _) in enumerate(columns)}

        def typed(name: str, kind: str) -> Column:
            value = F.when(~is_missing(cells[name]), cells[name])
            return value if kind == "string" else value.cast("timestamp_ntz" if kind == "timestamp" else kind)

        return rows.select(*[typed(name, kind).alias(name) for name, kind in columns])


def load_undeclared_csv(spark: SparkSession, folder: str, report: str, table: str) -> DataFrame:
    """Reads the CSV files under ``folder`` without a declared schema and writes all their rows to one Parquet table at ``table``, with
    the types that fit every file. Returns the types found per file and column, which are also written, to ``report``."""
    sheets = UndeclaredSheets(spark, folder)
    sheets.column_types().write.parquet(report)
    types = spark.read.parquet(report)
    sheets.typed_rows(types).write.parquet(table)
    return types
