"""Entry point for ``python -m gramloom`` and for ``spark-submit``."""

from gramloom.cli import main

if __name__ == "__main__":
    main()
