"""Preparation of training text: scans, near-duplicate removal, language
identification, chat formatting, decontamination and source mixing.

Each module holds one operator on DataFrames; :mod:`queries` applies them to
a folder of tables.
"""
