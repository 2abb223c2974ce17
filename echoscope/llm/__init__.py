"""Preparation of training text: filters, duplicate removal, scoring and tokenization.

Each module holds one operator with its parameters, and the job that applies it to a folder of
tables. The modules work on DataFrames; numpy runs inside Spark tasks on Arrow batches.
"""
