"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator as DataFrame in, DataFrame out, and a query
function of ``(spark, data_dir)`` that applies it to a whole stored table.
"""
