"""Entry point for ``python -m lensmill`` and spark-submit."""

from lensmill.cli import main

if __name__ == "__main__":
    main()
