"""Column expressions: text normalisation, tokenising and vector arithmetic.

Everything here builds native Spark expressions (regular expressions and
higher-order array functions), so it runs inside whole-stage code generation.
"""
