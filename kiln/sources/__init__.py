"""Readers and writers: files, warehouse tables and JDBC databases."""
