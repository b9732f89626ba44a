"""Jobs that read input paths and write to an ``output`` directory. Each is a subcommand of ``python -m songshelf``.

Every run atomically publishes a new version of its output directory, and a rerun supersedes the previous version
without deleting it. In any path argument, ``<output>/<name>`` resolves to that file in the current version. Jobs never
call the site's API: changes are written as ``requests`` for a separate client to send.
"""
