"""Sinks that write one line of text per row."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from gaugeline.functions.literals import format_value
from gaugeline.operators.parsing import ERROR, encode_csv_record, decode_csv
from gaugeline.sinks.base import FolderSink, TableSink
from gaugeline.sources.files import CSV_OPTIONS, read_csv
from gaugeline.storage.locations import Location
from gaugeline.storage.tables import Schema, create_empty_df, read_folders


class _LineSink(FolderSink):
    def lines(self) -> DataFrame:
        """Read the output as a ``line`` column, without line terminators."""
        return read_folders(
            self.folder.spark,
            self.batch_folders(),
            StructType().add("line", "string"),
            "text",
        )


class CsvSink(_LineSink):
    """Writes headerless CSV files with one record per line.

    By default, a value containing a line break fails the write; see ``fits``. With ``line_breaks``, such
    values are quoted instead, which makes the files non-splittable.
    """

    def __init__(
        self,
        folder: Location,
        schema: Schema,
        changelog: bool = False,
        line_breaks: bool = False,
    ):
        super().__init__(folder, schema, changelog)
        self._line_breaks = line_breaks

    def fits(self) -> Column:
        """Return a predicate on the sink's columns that is true for rows without line breaks."""
        string_cols = [
            F.col(field.name)
            for field in self.schema
            if isinstance(field.dataType, StringType)
        ]
        has_line_break = reduce(
            or_,
            (col.contains("\n") | col.contains("\r") for col in string_cols),
            F.lit(False),
        )
        return ~F.coalesce(has_line_break, F.lit(False))

    def read(self):
        if not self.batch_folders():
            return create_empty_df(self.folder.spark, self.schema)
        if self._line_breaks:
            options = CSV_OPTIONS | {
                "multiLine": True,
                "lineSep": "\n",
                "recursiveFileLookup": True,
            }
            return self.folder.spark.read.csv(self.folder.path, self.schema, **options)
        return read_csv(self.folder.spark, self.folder.path, self.schema)

    def lines_with_values(self) -> DataFrame:
        """Return each raw ``line`` alongside its parsed columns."""
        return decode_csv(self.lines(), self.schema, strict=True).drop(ERROR)

    def _save(self, df, path):
        # Readers strip a byte order mark at the start of a file, so quote values that start with one.
        record = encode_csv_record(self.schema, quote_byte_order_mark=True)
        line_break_error = F.raise_error(
            f"sink '{self.name}' holds one record per line, but a value has a line break"
        )
        df.select(
            F.when(self.fits() | F.lit(self._line_breaks), record).otherwise(
                line_break_error
            )
        ).write.text(path)


class TextSink(_LineSink):
    """Writes human-readable rows as ``tag> value,value``, omitting the prefix if there is no tag.

    Nulls are written as ``null`` and line breaks are replaced with spaces. Values are never quoted.
    """

    def __init__(
        self,
        folder: Location,
        schema: Schema,
        tag: str | None = None,
        changelog: bool = False,
    ):
        super().__init__(folder, schema, changelog)
        self.tag = tag

    def read(self):
        return self.lines()

    def _save(self, df, path):
        def format_column(name: str, data_type) -> Column:
            text = format_value(F.col(f"`{name}`"), data_type)
            if not isinstance(data_type, NumericType):
                text = F.replace(
                    F.replace(text, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" ")
                )
            return F.coalesce(text, F.lit("null"))

        values = F.concat_ws(
            ",", *(format_column(field.name, field.dataType) for field in self.schema)
        )
        df.select(
            F.concat(F.lit(f"{self.tag}> " if self.tag else ""), values)
        ).write.text(path)


class PrintedTable(TableSink):
    """Writes a result both as tagged lines in ``<folder>/text`` and as Parquet in ``<folder>/rows``.

    The text output cannot always be parsed back: an id may contain a comma or be the string ``null``.
    """

    def __init__(
        self,
        folder: Location,
        schema: Schema,
        tag: str | None = None,
        changelog: bool = False,
    ):
        super().__init__(folder / "rows", schema, changelog)
        self.name = folder.name
        self.tag = tag
        self.text = TextSink(folder / "text", self.schema, tag, changelog)

    def write(self, df: DataFrame, batch_id: int):
        super().write(df, batch_id)
        self.text.write(self.read_batch(batch_id), batch_id)
