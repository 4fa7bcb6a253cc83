"""Entry point for ``python -m celltide``. This file can also be passed to ``spark-submit``."""

from celltide.cli import main

if __name__ == "__main__":
    main()
