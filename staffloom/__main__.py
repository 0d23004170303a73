"""Entry point for ``python -m staffloom`` and for ``spark-submit``."""

from staffloom.cli import main

if __name__ == "__main__":
    main()
