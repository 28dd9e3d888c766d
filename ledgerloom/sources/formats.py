"""Output file formats, with the read and write options needed for a lossless round trip."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame

PARQUET_DICTIONARY_OPTION = "parquet.enable.dictionary"
DICTIONARY_ENCODED_TYPES = ("string", "int", "date")
PAGE_BREAK = "\f"


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with its options."""

    source: str
    options: Mapping[str, str] = field(default_factory=dict)
    read_only_options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self) -> dict[str, str]:
        """Return the reader options."""
        return {**self.options, **self.read_only_options}

    def write_options(self, df: DataFrame) -> dict[str, str]:
        """Return the writer options for ``df``."""
        if self.source != "parquet":
            return dict(self.options)
        # Amounts and IDs have high cardinality, and trying to dictionary-encode them takes a third of the write time.
        dictionary_options = {
            f"{PARQUET_DICTIONARY_OPTION}#{column}": "true"
            for column, dtype in df.dtypes
            if dtype in DICTIONARY_ENCODED_TYPES
        }
        return {
            **self.options,
            PARQUET_DICTIONARY_OPTION: "false",
            **dictionary_options,
        }


# Use RFC 4180 quoting to preserve commas, quotes, line breaks and leading or trailing whitespace in strings.
CSV = FileFormat(
    "csv",
    {
        "header": "true",
        "escape": '"',
        "lineSep": "\n",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
    # Use a null sentinel that never occurs in the data; otherwise the reader parses quoted empty strings as null.
    read_only_options={"nullValue": uuid4().hex},
)

FORMATS = {
    "parquet": FileFormat("parquet", {"compression": "zstd"}),
    "json": FileFormat("json", {"ignoreNullFields": "false"}),
    "lines": FileFormat("text"),
    # Multiline documents separated by form feeds.
    "pages": FileFormat("text", {"lineSep": PAGE_BREAK}),
    "csv": CSV,
    # Higher compression levels are much slower on numeric data and save little space.
    "csv.gz": replace(
        CSV,
        options={**CSV.options, "compression": "gzip", "zlib.compress.level": "FIVE"},
    ),
}
