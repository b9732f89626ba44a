"""Clean, load, search and maintain a song-sheet catalog with Spark.

``operators`` are DataFrame transformations, ``plans`` bind them to a directory of tables, ``jobs`` run them as
file-based batch jobs, and ``streaming`` updates tables incrementally as files arrive.
"""

__version__ = "0.1.0"
