"""Run as ``python -m skyledger``, or pass this file to ``spark-submit``."""

from skyledger.cli import main

if __name__ == "__main__":
    main()
