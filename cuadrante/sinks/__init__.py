"""Writers: idempotent appends, clustered tables, exports, JDBC and schema evolution."""
