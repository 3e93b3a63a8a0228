"""Entry point for ``python -m tallywharf`` and ``spark-submit``."""

from tallywharf.cli import main

if __name__ == "__main__":
    main()
