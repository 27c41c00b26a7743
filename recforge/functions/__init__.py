"""Column expressions: parsers, vector arithmetic, hashing and text formatting.

Everything here returns a `Column`, so it runs inside whole-stage code generation on the
executors and composes with any DataFrame, batch or streaming.
"""
