"""The star schema: six dimension tables and six fact tables, each with its own grain.

Items, payments and reviews can all have multiple rows per order, so they are never joined directly to each other. One
side is aggregated to order grain first to avoid double counting.
"""
