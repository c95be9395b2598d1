"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface; ``jobs``
holds the ready-made jobs ``job(spark, tables_dir)`` that apply them, with
production parameters, to whole tables. Nothing outside this package imports it.
"""
