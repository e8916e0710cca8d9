"""Entry point for ``python -m convlift`` and for ``spark-submit``."""

from convlift.cli import main

if __name__ == "__main__":
    main()
