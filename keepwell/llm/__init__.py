"""Operators that prepare text for training language models.

Nothing outside this subpackage imports it.  Every operator takes and returns
DataFrames; intermediate tables go to the shared folder that the session names
in ``spark.checkpoint.dir``.
"""
