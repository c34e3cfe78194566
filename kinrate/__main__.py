"""Entry point for ``python -m kinrate`` and for ``spark-submit``."""

from kinrate.cli import main

if __name__ == "__main__":
    main()
