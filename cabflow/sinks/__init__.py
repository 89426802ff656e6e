"""Writers: catalog tables, partitioned layouts, merges, CSV/JSON landing, JDBC."""
