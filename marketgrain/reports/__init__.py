"""Predefined reports, each a function from a model to a DataFrame, and the code that publishes them.

Product revenue is the sum of item prices; it excludes freight and is independent of payments. Null grouping keys form
their own group.
"""
