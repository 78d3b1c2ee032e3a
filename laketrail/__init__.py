"""Derive job-to-table read and write lineage from cloud storage access logs.

    job run -> cluster id -> logged request -> storage path -> metastore table

``functions`` provides column expressions and ``relational`` provides skew-tolerant joins.
``graph``, ``operators`` and ``learning`` build DataFrame transformations on top of them.
``sources`` handles table I/O, ``streaming`` keeps results up to date, and ``plans`` combines these
into reports that take a session and an input location. ``llm`` is a separate, optional package.
"""

__version__ = "0.1.0"
