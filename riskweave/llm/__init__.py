"""Training-data operators: text cleaning, filtering, de-duplication, tokens and search.

Each module holds one operator with its own interface, plus the thin jobs of
``(spark, data_dir)`` that apply it to a stored table. Nothing outside this
package imports it.
"""
