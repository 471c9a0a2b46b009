"""Operators for preparing language-model training data with Spark.

Near-duplicate and substring deduplication, quality and language-model scores,
nearest-neighbour search, benchmark decontamination, source mixing, sharding,
chat formatting, prefix trees and repairs of conversations, and token counts. Each module holds one operator with its general interface
and a function of ``(spark, tables_dir)`` that applies it to a whole table.
"""
