"""Entry point for ``python -m songshelf`` and ``spark-submit``."""

from songshelf.cli import main

if __name__ == "__main__":
    main()
