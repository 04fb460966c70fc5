"""Readers and writers: Parquet tables, text and delimited files, JDBC, message queues,
wide-column cell tables, document collections and custom streaming sources."""
