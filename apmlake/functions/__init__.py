"""Column expressions shared by the operators.

Everything here builds built-in Spark expressions, so it stays inside
whole-stage code generation; there are no Python UDFs.
"""
