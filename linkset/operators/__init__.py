"""DataFrame-to-DataFrame transformations.

Edge tables have the columns ``src``, ``dst`` and, where lengths matter, ``weight``. Set tables
have ``rid`` and ``tokens``.
"""
