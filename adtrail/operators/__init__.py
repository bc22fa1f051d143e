"""Operators: DataFrame-to-DataFrame building blocks for tables and streams."""
