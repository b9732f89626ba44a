"""Named queries over a directory of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A query computes a result without publishing it. The job of the same name in ``songshelf.jobs`` runs the same logic,
reading input files and writing output files.

Where the result can be expressed in SQL, the query has a matching ``..._SQL`` constant: a reference implementation in
plain DuckDB SQL, written without regard to scale. The tests compare the two.
"""
