"""Column expressions built from Spark's built-in functions.

Every function here maps ``Column -> Column`` and stays inside the JVM, so the
expressions fuse into whole-stage code generation or run as Spark's
interpreted higher-order functions; none calls back into Python.
"""
