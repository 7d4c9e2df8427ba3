"""Sources and sinks: typed table readers, CSV scans, parquet/CSV/JSON writers."""

from claimwise.sources.files import (csv_import, csv_sink, csv_source, distribution_json_sink,
                                     parquet_sink)
from claimwise.sources.tables import (DECLARED_TYPES, apply_declared_types,
                                      columns_with_prefix, read_table, table_path)

__all__ = ["DECLARED_TYPES", "apply_declared_types", "columns_with_prefix", "csv_import",
           "csv_sink", "csv_source", "distribution_json_sink", "parquet_sink", "read_table",
           "table_path"]
