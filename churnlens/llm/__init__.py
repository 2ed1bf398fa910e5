"""Operators that prepare text, web pages and vectors for language-model training.

Each module holds one operator with a general DataFrame interface; :mod:`churnlens.llm.jobs`
applies them to the tables of a data folder. Nothing else in the library imports this package.
"""
