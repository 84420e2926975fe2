"""The jobs, one package per subject.

In each package, ``jobs`` and ``streams`` hold the entry points that read and write, ``queries``
holds reports over a folder of input tables, and ``sql`` states the same results in DuckDB SQL for
the tests. The other modules map DataFrames to DataFrames.
"""
