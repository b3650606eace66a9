"""Entry point for `python -m inkmill` and spark-submit."""

from inkmill.cli import main

if __name__ == "__main__":
    main()
