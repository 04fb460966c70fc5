"""Column expressions: tokenizers, pair parsing and rendering, time keys and window keys.

All of them are built from ``pyspark.sql.functions`` so they run inside whole-stage codegen.
"""
