"""File layouts: schemas that define a file's column names, headers, order and data types."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, coalesce, col, expr, lit, try_element_at

from monthbook.functions import ColumnOrName
from monthbook.functions.measures import MONEY_TYPE

# Open layouts store undeclared, non-null values in this map column, keyed by exact header. Unlike column names, map
# keys can differ only in case, and new columns require no schema migration of stored months.
OTHER_COLUMNS = "other_columns"


@dataclass(frozen=True)
class Field:
    """A column definition: table column name, file header and data type.

    ``position`` is the index at which a computed field is inserted in an open-layout file; by default it goes last.
    """

    name: str
    header: str
    data_type: str
    position: int | None = None


def text(name: str, header: str | None = None, position: int | None = None) -> Field:
    return Field(name, header or name, "string", position)


def count(name: str, header: str | None = None) -> Field:
    return Field(name, header or name, "bigint")


def number(name: str, header: str | None = None) -> Field:
    return Field(name, header or name, "int")


def rate(name: str, header: str | None = None) -> Field:
    return Field(name, header or name, "double")


def money(name: str, header: str | None = None) -> Field:
    return Field(name, header or name, MONEY_TYPE)


class FileColumn(NamedTuple):
    """A column of an open-layout file, identified by field name if declared and by header otherwise."""

    name: str
    declared: bool


@dataclass(frozen=True)
class Layout:
    """A file schema with fields in output order. An open layout also passes through undeclared columns."""

    fields: tuple[Field, ...]
    is_open: bool = False

    @classmethod
    def fixed(cls, *fields: Field) -> Layout:
        return cls(fields)

    @classmethod
    def open(cls, *fields: Field) -> Layout:
        return cls(fields, is_open=True)

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def column_types(self) -> dict[str, str]:
        """The table schema for this layout, as a mapping of column name to data type."""
        types = {field.name: field.data_type for field in self.fields}
        return types | {OTHER_COLUMNS: "map<string,string>"} if self.is_open else types

    def pick(self, *names: str) -> list[Field]:
        by_name = {field.name: field for field in self.fields}
        return [by_name[name] for name in names]

    def without(self, *names: str) -> Layout:
        dropped = self.pick(*names)
        return replace(
            self, fields=tuple(field for field in self.fields if field not in dropped)
        )

    def insert(self, position: int, *fields: Field) -> Layout:
        return replace(
            self, fields=self.fields[:position] + fields + self.fields[position:]
        )

    def with_headers(self, **headers: str) -> Layout:
        replacements = {
            field: replace(field, header=headers[field.name])
            for field in self.pick(*headers)
        }
        return replace(
            self, fields=tuple(replacements.get(field, field) for field in self.fields)
        )

    def arrange(self, source_cols: Sequence[FileColumn] = ()) -> list[FileColumn]:
        """Return the output columns: the source columns in their original order, plus any missing declared fields."""
        columns = list(source_cols)
        for field in self.fields:
            column = FileColumn(field.name, declared=True)
            if column not in columns:
                columns.insert(
                    len(columns) if field.position is None else field.position, column
                )
        return columns

    def to_file(
        self,
        df: DataFrame,
        source_cols: Sequence[FileColumn] = (),
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Project ``df`` to the output file schema: one column per header, followed by the columns in ``keep``.

        If an undeclared source column matches a field's output header, it is used to fill that field's nulls.
        """
        header_map = dict(zip(self.names, self.headers))
        name_map = dict(zip(self.headers, self.names))

        def resolve_column(header: str) -> ColumnOrName:
            if FileColumn(header, declared=False) not in source_cols:
                return name_map[header]
            value = try_element_at(OTHER_COLUMNS, lit(header))
            return (
                coalesce(col(name_map[header]).cast("string"), value)
                if header in name_map
                else value
            )

        headers = dict.fromkeys(
            header_map[name] if declared else name
            for name, declared in self.arrange(source_cols)
        )
        return df.select(*map(resolve_column, headers), *keep).toDF(*headers, *keep)


def serialize_other_columns(df: DataFrame) -> DataFrame:
    """Serialize undeclared columns into ``extra`` as ``name=value`` pairs, sorted by name and joined with ``|``."""
    pairs_sql = f"transform(sort_array(map_entries({OTHER_COLUMNS})), cell -> concat(cell.key, '=', cell.value))"
    return df.withColumn("extra", array_join(expr(pairs_sql), "|")).drop(OTHER_COLUMNS)
