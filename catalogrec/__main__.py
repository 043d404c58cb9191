"""Entry point for ``python -m catalogrec`` and ``spark-submit``."""

from catalogrec.cli import main

if __name__ == "__main__":
    main()
