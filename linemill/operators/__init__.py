"""DataFrame transformations.

*Lines* have a string column ``value``. *Records* have ``number`` (bigint) and ``text`` (string).
Column names that begin with an underscore are reserved for internal use by the operators.
"""
