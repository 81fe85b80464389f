"""Writers for published outputs; each returns the written data read back."""

from tillroll.sinks.files import (
    write_csv, write_document, write_json_records, write_parquet,
)

__all__ = ["write_csv", "write_document", "write_json_records", "write_parquet"]
