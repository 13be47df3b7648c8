"""Preparation of training text: cleaning, de-duplication, mixing, encoding and search.

Every operator takes and returns DataFrames and works on whole tables and
whole texts. Next to each operator stands its report, a function of
`(spark, location)` that applies it to the tables in one folder.
"""
