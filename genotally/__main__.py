"""Entry point for `python -m genotally` and for spark-submit."""

from genotally.cli import main

if __name__ == "__main__":
    main()
