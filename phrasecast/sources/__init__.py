"""Readers and writers: corpus text, count files, the model table, JDBC."""
