"""Supported input file formats, with options for lossless reads and writes."""

from collections.abc import Mapping
from dataclasses import dataclass, field

_STRICT_READ_OPTIONS = {"mode": "FAILFAST", "timeZone": "UTC"}
_LOSSLESS_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# With an explicit null marker, a quoted empty field is an empty string; an unquoted one is null.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True, eq=False)
class FileFormat:
    """A Spark file format. Typed formats embed their schema; others use the declared schema."""

    name: str
    is_typed: bool = True
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)
    # Lossless conversions applied by the reader, from stored type to declared type.
    read_as: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet", read_as={"int": "bigint", "timestamp_ntz": "timestamp"})
ORC = FileFormat("orc")
JSON = FileFormat(
    "json",
    is_typed=False,
    read_options=_STRICT_READ_OPTIONS,
    write_options=_LOSSLESS_WRITE_OPTIONS,
)
CSV = FileFormat(
    "csv",
    is_typed=False,
    read_options=_STRICT_READ_OPTIONS
    | _CSV_DIALECT
    | {"enforceSchema": "false", "multiLine": "true"},
    write_options=_LOSSLESS_WRITE_OPTIONS | _CSV_DIALECT,
)
FORMATS = (PARQUET, ORC, JSON, CSV)
